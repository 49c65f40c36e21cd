-- The upper fences of the property measures, and the values beyond them.
WITH measures AS ${listing_measures}, quartiles AS (
    SELECT column_name, unnest([1.5, 3]::DOUBLE[]) AS k,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM measures
    GROUP BY column_name
)
SELECT column_name, k, count(x) AS n_values, q1, q3, q3 - q1 AS iqr,
       q3 + k * (q3 - q1) AS upper_bound, count(*) FILTER (x > q3 + k * (q3 - q1)) AS n_outliers
FROM measures JOIN quartiles USING (column_name)
GROUP BY column_name, k, q1, q3
