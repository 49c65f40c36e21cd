-- Each county's prepared parcels and its complete ones.
SELECT county_code_bin, count(parcelid) AS n_prepared, count(*) FILTER (is_complete) AS n_complete,
       n_complete / nullif(n_prepared, 0) AS kept_share
FROM (SELECT unnest(['Los Angeles County', 'Orange County', 'Ventura County']) AS county_code_bin)
LEFT JOIN ${prepared_parcels} USING (county_code_bin)
GROUP BY county_code_bin
