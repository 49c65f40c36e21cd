-- Each parcel's last transaction of 2017.
SELECT DISTINCT ON (parcelid) *, count(*) OVER (PARTITION BY parcelid) AS n_transactions
FROM ${sales}
WHERE year(transactiondate) = 2017
ORDER BY parcelid, transactiondate DESC, logerror NULLS LAST
