-- A t-test of each zip area's errors against the overall mean.
WITH parcels AS (SELECT * FROM ${parcel_errors} WHERE logerror IS NOT NULL), zips AS (
    SELECT zip, count(*) AS n_parcels, avg(logerror) AS mean_logerror,
           (SELECT avg(logerror) FROM parcels) AS overall_mean,
           if(min(logerror) < max(logerror), stddev_samp(logerror), NULL) AS spread
    FROM parcels
    WHERE zip IS NOT NULL
    GROUP BY zip
), ratios AS (
    SELECT *, (mean_logerror - overall_mean) / (spread / sqrt(n_parcels)) AS t_stat,
           t_stat ** 2 AS f_stat, 1 AS df1, n_parcels - 1 AS df2
    FROM zips
)
SELECT zip, n_parcels, mean_logerror, overall_mean, t_stat, p_value,
       CASE WHEN t_stat IS NULL THEN 'untested' WHEN p_value >= 0.05 THEN 'same'
            WHEN t_stat > 0 THEN 'higher' ELSE 'lower' END AS verdict
FROM (SELECT *, ${f_tail} AS p_value FROM ratios)
