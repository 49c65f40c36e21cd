-- The mean error per county and quarter of its lot sizes.
WITH lots AS (
    SELECT county, lotsizesquarefeet AS lot, logerror,
           quantile_cont(lot, [0.25, 0.5, 0.75]) OVER (PARTITION BY county) AS q
    FROM ${parcel_errors}
    WHERE county IS NOT NULL AND lot IS NOT NULL AND logerror IS NOT NULL
)
SELECT county,
       CASE WHEN lot <= q[1] THEN 'Small' WHEN lot <= q[2] THEN 'Medium'
            WHEN lot <= q[3] THEN 'Large' ELSE 'Extra-Large' END AS lot_band,
       count(*) AS n_parcels, min(lot) AS min_lot, max(lot) AS max_lot,
       avg(logerror) AS mean_logerror
FROM lots
GROUP BY county, lot_band
