-- The Gaussian kernel density of the positive errors on a log axis, summed value by value.
WITH logs AS (SELECT log10(logerror) AS x FROM ${sales} WHERE logerror > 0), spread AS (
    SELECT min(x) AS lo, max(x) AS hi, count(*) AS n_values,
           stddev_samp(x) * pow(n_values, -0.2) AS bandwidth, unnest(range(200))::INT AS point_no
    FROM logs
    HAVING min(x) < max(x)
), grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS log_value FROM spread
), curve AS (
    SELECT *, (SELECT avg(exp(-pow((log_value - x) / bandwidth, 2) / 2)) FROM logs)
               / (bandwidth * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point_no, log_value, if(height < 1e-300, 0, height) AS density, bandwidth, n_values
FROM curve
