-- How many listings lack how many columns.
SELECT n_cols_missing, percent_missing, count(*) AS row_counts,
       (row_number() OVER (ORDER BY n_cols_missing))::INT AS sort_position
FROM (
    SELECT (count(*) FILTER (NOT is_filled))::INT AS n_cols_missing,
           n_cols_missing / count(*) AS percent_missing
    FROM ${listing_cells}
    GROUP BY id
)
GROUP BY n_cols_missing, percent_missing
