-- The error's mean and spread per county and floor area band.
SELECT county, ${home_size} AS home_sizes, count(*) AS n_parcels,
       avg(logerror) AS mean_logerror, stddev_samp(logerror) AS std_logerror
FROM ${parcel_errors}
WHERE county IS NOT NULL AND home_sizes IS NOT NULL AND logerror IS NOT NULL
GROUP BY county, home_sizes
