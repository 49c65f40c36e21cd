-- Each zip area's mean error beside the overall mean.
WITH parcels AS ${parcel_errors}
SELECT zip, count(*) AS n_parcels, count(logerror) AS n_errors, avg(logerror) AS mean_logerror,
       (SELECT avg(logerror) FROM parcels) AS overall_mean
FROM parcels
WHERE zip IS NOT NULL
GROUP BY zip
