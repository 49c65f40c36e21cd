-- The prepared parcels with their derived columns, and whether each is complete.
WITH acquired AS ${acquire_properties}, judged AS (
    SELECT * EXCLUDE (
        censustractandblock, finishedsquarefeet12, buildingqualitytypeid, heatingorsystemtypeid,
        propertyzoningdesc, heatingorsystemdesc, unitcnt
    )
    FROM acquired
)
SELECT parcelid, logerror, ${county_name} AS county_code_bin,
       coalesce(county_code_bin = 'Orange County', false)::INT AS county_code_bin_orange_county,
       coalesce(county_code_bin = 'Ventura County', false)::INT AS county_code_bin_ventura_county,
       ${home_size} AS home_sizes,
       bedroomcnt + bathroomcnt AS total_rooms,
       CASE WHEN bedroomcnt <= 0 THEN NULL
            WHEN bedroomcnt <= 2 THEN 'Small: 0-2 bedrooms'
            WHEN bedroomcnt <= 4 THEN 'Medium: 3-4 bedrooms'
            WHEN bedroomcnt <= 6 THEN 'Large: 5-6 bedrooms'
            WHEN bedroomcnt <= 15 THEN 'Extra-Large: 7-15 bedrooms' END AS bedroom_bins,
       CASE WHEN bathroomcnt <= 0 THEN NULL
            WHEN bathroomcnt <= 2 THEN 'Small: 0-2 bathrooms'
            WHEN bathroomcnt <= 4 THEN 'Medium: 3-4 bathrooms'
            WHEN bathroomcnt <= 6 THEN 'Large: 5-6 bathrooms'
            WHEN bathroomcnt <= 15 THEN 'Extra-Large: 8-15 bathrooms' END AS bathroom_bins,
       n_kept_columns,
       (county_code_bin || home_sizes || bedroom_bins || bathroom_bins) IS NOT NULL
           AND n_missing = 0 AS is_complete
FROM acquired JOIN ${half_filled_parcels} USING (parcelid)
