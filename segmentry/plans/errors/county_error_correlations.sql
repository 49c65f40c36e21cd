-- Within each county, the correlation of the error with floor area and with lot size.
WITH pairs AS (
    SELECT county, logerror,
           unnest(['calculatedfinishedsquarefeet', 'lotsizesquarefeet']) AS measure,
           unnest([calculatedfinishedsquarefeet, lotsizesquarefeet]) AS size
    FROM (SELECT unnest(['Los Angeles County', 'Orange County', 'Ventura County']) AS county)
    LEFT JOIN ${parcel_errors} USING (county)
), correlated AS (
    SELECT county, measure, count(logerror + size) AS n_pairs,
           if(n_pairs < 3, NULL, nullif(corr(logerror, size), 'NaN')) AS r,
           1 AS df1, n_pairs - 2 AS df2, r * r * df2 / nullif(greatest(1 - r * r, 0), 0) AS f_stat
    FROM pairs
    GROUP BY county, measure
)
SELECT *, p_value < 0.05 AS reject
FROM (SELECT county, measure, n_pairs, r, if(abs(r) >= 1, 0, ${f_tail}) AS p_value FROM correlated)
