-- The statistics of the four flower measures.
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (
    SELECT column_name, if(isnan(measured), NULL, measured) AS x
    FROM flowers
    UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
        sepal_length, sepal_width, petal_length, petal_width
    ))
)
GROUP BY column_name
