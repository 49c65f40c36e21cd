-- The property roll with NaN as null.
SELECT * REPLACE (
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(bedroomcnt), NULL, bedroomcnt) AS bedroomcnt,
    if(isnan(bathroomcnt), NULL, bathroomcnt) AS bathroomcnt,
    if(isnan(calculatedfinishedsquarefeet), NULL, calculatedfinishedsquarefeet)
        AS calculatedfinishedsquarefeet,
    if(isnan(lotsizesquarefeet), NULL, lotsizesquarefeet) AS lotsizesquarefeet,
    if(isnan(taxvaluedollarcnt), NULL, taxvaluedollarcnt) AS taxvaluedollarcnt,
    if(isnan(fips), NULL, fips) AS fips,
    if(isnan(regionidzip), NULL, regionidzip) AS regionidzip,
    if(isnan(unitcnt), NULL, unitcnt) AS unitcnt,
    if(isnan(yearbuilt), NULL, yearbuilt) AS yearbuilt,
    if(isnan(censustractandblock), NULL, censustractandblock) AS censustractandblock,
    if(isnan(finishedsquarefeet12), NULL, finishedsquarefeet12) AS finishedsquarefeet12,
    if(isnan(buildingqualitytypeid), NULL, buildingqualitytypeid) AS buildingqualitytypeid
)
FROM properties_2017
