-- One-way analyses of the error's variance by county and by zip area.
WITH cases AS (
    SELECT unnest(['county', 'zip']) AS factor, unnest([county, zip::VARCHAR]) AS area, logerror
    FROM ${parcel_errors}
), centred AS (
    SELECT *, avg(logerror) OVER (PARTITION BY factor) AS grand_mean,
           avg(logerror) OVER (PARTITION BY factor, area) AS area_mean
    FROM cases
    WHERE area IS NOT NULL AND logerror IS NOT NULL
), ratios AS (
    SELECT factor, count(area) AS n_parcels, count(DISTINCT area) AS n_groups,
           n_groups - 1 AS df1, n_parcels - n_groups AS df2,
           sum((area_mean - grand_mean) ** 2) * df2
               / nullif(sum((logerror - area_mean) ** 2) * df1, 0) AS f_stat
    FROM (SELECT unnest(['county', 'zip']) AS factor) LEFT JOIN centred USING (factor)
    GROUP BY factor
)
SELECT *, p_value < 0.05 AS reject
FROM (SELECT factor, n_parcels, n_groups, f_stat, ${f_tail} AS p_value FROM ratios)
