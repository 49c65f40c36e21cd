-- Each located parcel with its last sale whose error is not recorded again after the cutoff.
WITH recorded AS ${sales}, last_sales AS (
    SELECT DISTINCT ON (parcelid) *
    FROM recorded sale
    WHERE year(transactiondate) <= 2017 AND NOT EXISTS (
        SELECT 1 FROM recorded later
        WHERE year(later.transactiondate) > 2017 AND later.parcelid = sale.parcelid
          AND later.logerror IS NOT DISTINCT FROM sale.logerror
    )
    ORDER BY parcelid, transactiondate DESC, logerror NULLS LAST
)
SELECT * FROM ${located_listings} JOIN last_sales USING (parcelid)
