-- The county of the enclosing query's row.
CASE WHEN fips > 0 AND fips <= 6037 THEN 'Los Angeles County'
     WHEN fips > 6037 AND fips <= 6059 THEN 'Orange County'
     WHEN fips > 6059 AND fips <= 6111 THEN 'Ventura County' END
