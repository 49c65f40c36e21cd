-- Single-unit homes per land-use description.
SELECT propertylandusedesc, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, propertylandusedesc))::INT AS sort_position
FROM ${listings} JOIN propertylandusetype USING (propertylandusetypeid)
WHERE ${is_single_unit} AND propertylandusedesc IS NOT NULL
GROUP BY propertylandusedesc
