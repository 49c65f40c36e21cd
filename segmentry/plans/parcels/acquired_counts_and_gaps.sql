-- The working table's value counts, and its gaps by column and by row.
WITH acquired AS ${acquire_properties}, cells AS (
    UNPIVOT (SELECT parcelid AS parcel, COLUMNS(*) IS NULL FROM acquired)
    ON COLUMNS(* EXCLUDE (parcel)) INTO NAME column_name VALUE is_missing
), codes AS (
    UNPIVOT (
        SELECT trunc(COLUMNS('fips|regionidzip|censustractandblock|typeid$'))::HUGEINT::VARCHAR,
               COLUMNS('desc$')
        FROM acquired
    ) ON COLUMNS(*) INTO NAME column_name VALUE "value"
), counts AS (
    SELECT 'value_counts' AS report, column_name, "value", count(*) AS n_rows
    FROM codes GROUP BY ALL
    UNION ALL
    SELECT 'missing_by_column', column_name, '*', count(*) FILTER (is_missing)
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT 'missing_by_row', '*', n_missing::VARCHAR, count(*)
    FROM (SELECT count(*) FILTER (is_missing) AS n_missing FROM cells GROUP BY parcel)
    GROUP BY ALL
)
SELECT *, n_rows / (SELECT count(*) FROM acquired) AS "share" FROM counts
