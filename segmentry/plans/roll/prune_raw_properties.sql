-- The listings that are 75% filled in the columns that are 60% filled.
WITH cells AS ${listing_cells}, kept AS (
    SELECT column_name FROM cells
    GROUP BY column_name
    HAVING count(*) FILTER (is_filled) >= round_even(count(*) * 60 / 100, 0)
), judged AS (
    SELECT id, count(*)::INT AS n_kept_columns,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT is_filled) AS gaps
    FROM cells JOIN kept USING (column_name)
    GROUP BY id
    HAVING count(*) FILTER (is_filled) >= round_even(count(*) * 75 / 100, 0)
)
SELECT id, parcelid, n_kept_columns, coalesce(gaps, '') AS missing_columns
FROM judged JOIN properties_2017 USING (id)
