-- Which columns are filled enough to keep at 50% and at 60%.
SELECT column_name, required_percent, n_values,
       round_even(n_rows * required_percent / 100, 0)::BIGINT AS threshold,
       n_values >= threshold AS is_kept
FROM (
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (is_filled) AS n_values,
           unnest([50, 60]) AS required_percent
    FROM ${listing_cells}
    GROUP BY column_name
)
