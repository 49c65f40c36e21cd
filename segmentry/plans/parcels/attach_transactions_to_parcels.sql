-- Each parcel's listings beside its transactions.
WITH listed AS (
    SELECT DISTINCT ON (parcelid) parcelid, fips, taxvaluedollarcnt,
           count(*) OVER (PARTITION BY parcelid) AS n
    FROM ${listings}
    ORDER BY parcelid, id
), sold AS (
    SELECT parcelid, count(*) AS n, max(transactiondate) AS last_date,
           avg(logerror) AS mean_logerror
    FROM ${sales}
    GROUP BY parcelid
)
SELECT parcelid, coalesce(listed.n, 0) AS n_listings, fips, taxvaluedollarcnt,
       coalesce(sold.n, 0) AS n_transactions, last_date, mean_logerror
FROM listed FULL JOIN sold USING (parcelid)
