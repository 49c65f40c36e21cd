-- Within each county, one-way analyses of the error's variance by home size and by lot quarter.
WITH parcels AS (
    SELECT *, lotsizesquarefeet AS lot,
           quantile_cont(lot, [0.25, 0.5, 0.75]) OVER (PARTITION BY county) AS q
    FROM ${parcel_errors}
    WHERE logerror IS NOT NULL
), cases AS (
    SELECT county, 'home_sizes' AS factor, ${home_size} AS band, logerror FROM parcels
    UNION ALL
    SELECT county, 'lot_band', ((lot > q[1])::INT + (lot > q[2])::INT + (lot > q[3])::INT)::VARCHAR,
           logerror
    FROM parcels
), centred AS (
    SELECT *, avg(logerror) OVER (PARTITION BY county, factor) AS grand_mean,
           avg(logerror) OVER (PARTITION BY county, factor, band) AS band_mean
    FROM cases
    WHERE band IS NOT NULL
), tests AS (
    SELECT county, unnest(['home_sizes', 'lot_band']) AS factor
    FROM (SELECT unnest(['Los Angeles County', 'Orange County', 'Ventura County']) AS county)
), ratios AS (
    SELECT county, factor, count(band) AS n_parcels, count(DISTINCT band) AS n_groups,
           n_groups - 1 AS df1, n_parcels - n_groups AS df2,
           sum((band_mean - grand_mean) ** 2) * df2
               / nullif(sum((logerror - band_mean) ** 2) * df1, 0) AS f_stat
    FROM tests LEFT JOIN centred USING (county, factor)
    GROUP BY county, factor
)
SELECT *, p_value < 0.05 AS reject
FROM (SELECT county, factor, n_parcels, n_groups, f_stat, ${f_tail} AS p_value FROM ratios)
