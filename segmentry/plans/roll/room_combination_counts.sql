-- Listings per combination of county code, bedrooms and bathrooms.
SELECT fips, bedroomcnt, bathroomcnt, count(*) AS n_rows,
       row_number() OVER (ORDER BY fips, bedroomcnt, bathroomcnt) AS sort_position
FROM ${listings}
WHERE fips IS NOT NULL AND bedroomcnt IS NOT NULL AND bathroomcnt IS NOT NULL
GROUP BY fips, bedroomcnt, bathroomcnt
