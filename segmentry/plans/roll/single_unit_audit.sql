-- Listings per land use and the first single-unit rule they fail.
SELECT propertylandusetypeid,
       CASE WHEN coalesce(propertylandusetypeid, 0)
                 NOT IN (261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279) THEN 'land_use'
            WHEN coalesce(bedroomcnt, 0) <= 0 THEN 'bedrooms'
            WHEN coalesce(bathroomcnt, 0) <= 0 THEN 'bathrooms'
            WHEN unitcnt > 1 THEN 'units'
            WHEN coalesce(calculatedfinishedsquarefeet, 0) <= 400 THEN 'area'
            ELSE 'kept' END AS verdict,
       count(*) AS n_rows, count(*) - count(unitcnt) AS n_units_unknown
FROM ${listings}
GROUP BY propertylandusetypeid, verdict
