-- Exact percentiles of the property measures and of the estimate error.
SELECT column_name, unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile_no, n_values,
       unnest(found) AS quantile_value
FROM (
    SELECT column_name, count(x) AS n_values,
           quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS found
    FROM (SELECT * FROM ${listing_measures} UNION ALL SELECT 'logerror', logerror FROM ${sales})
    GROUP BY column_name
)
