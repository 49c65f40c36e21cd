-- The parcels whose error is above the fence of their own zip area.
SELECT parcelid, zip, logerror, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound,
       logerror - upper_bound AS excess
FROM (
    SELECT *, quantile_cont(logerror, [0.25, 0.75]) OVER (PARTITION BY zip) AS q
    FROM ${parcel_errors}
    WHERE zip IS NOT NULL
)
WHERE logerror > upper_bound
