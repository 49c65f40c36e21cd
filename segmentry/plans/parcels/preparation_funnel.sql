-- The rows and columns left at each stage from the roll to the three splits.
WITH sizes AS (
    SELECT (SELECT count(*) FROM properties_2017) AS listed,
           (SELECT count(*) FROM ${sold_parcels}) AS sold,
           count(*) AS prepared, count(*) FILTER (is_complete) AS complete,
           max(n_kept_columns) AS kept, kept + 7 AS wide,
           (complete * 15 + 99) // 100 AS test, (complete - test + 4) // 5 AS validation
    FROM ${prepared_parcels}
)
SELECT unnest(range(1, 11))::INT AS stage_no,
       unnest(['source', 'acquired', 'columns_removed', 'columns_pruned', 'rows_pruned', 'derived',
               'complete', 'train', 'validate', 'test']) AS stage,
       unnest([listed, sold, sold, sold, prepared, prepared,
               complete, complete - test - validation, validation, test]) AS n_rows,
       unnest([24, 32, 25, kept, kept, wide, wide, wide, wide, wide]) AS n_columns
FROM sizes
