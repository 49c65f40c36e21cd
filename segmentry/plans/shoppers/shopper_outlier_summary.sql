-- The statistics of each measure's positive excesses.
SELECT "variable" || '_outliers' AS column_name, count(x) AS n_outliers, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT "variable", nullif(excess, 0) AS x FROM ${shopper_excesses})
GROUP BY "variable"
