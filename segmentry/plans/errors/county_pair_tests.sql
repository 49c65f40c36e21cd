-- Welch's t-test of the mean error for each pair of counties, corrected for the three comparisons.
WITH counties AS (
    SELECT county, count(logerror) AS n, avg(logerror) AS mean,
           if(min(logerror) < max(logerror), 1, 0) * var_samp(logerror) / n AS spread
    FROM (SELECT unnest(['Los Angeles County', 'Orange County', 'Ventura County']) AS county)
    LEFT JOIN ${parcel_errors} USING (county)
    GROUP BY county
), ratios AS (
    SELECT a.county AS county_a, b.county AS county_b, a.n AS n_a, b.n AS n_b,
           a.mean - b.mean AS mean_difference,
           mean_difference / sqrt(nullif(a.spread + b.spread, 0)) AS t_stat,
           nullif(a.spread + b.spread, 0) ** 2
               / (a.spread ** 2 / (a.n - 1) + b.spread ** 2 / (b.n - 1)) AS df2,
           1 AS df1, t_stat ** 2 AS f_stat
    FROM counties a JOIN counties b ON a.county < b.county
)
SELECT county_a, county_b, n_a, n_b, mean_difference, t_stat, df2 AS degrees_of_freedom, p_value,
       if(3 * p_value > 1, 1, 3 * p_value) AS p_adjusted,
       CASE WHEN t_stat IS NULL THEN 'untested' WHEN p_adjusted >= 0.05 THEN 'same'
            WHEN t_stat > 0 THEN 'higher' ELSE 'lower' END AS verdict
FROM (SELECT *, ${f_tail} AS p_value FROM ratios)
