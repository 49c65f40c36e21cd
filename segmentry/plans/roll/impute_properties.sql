-- The roll with the gaps of six columns filled.
WITH roll AS ${listings}, filled AS (
    SELECT id,
           coalesce(unitcnt, 1) AS units,
           coalesce(taxvaluedollarcnt, avg(taxvaluedollarcnt) OVER ()) AS worth,
           coalesce(calculatedfinishedsquarefeet, median(calculatedfinishedsquarefeet) OVER ())
               AS area,
           coalesce(lotsizesquarefeet, median(lotsizesquarefeet) OVER ()) AS lot,
           coalesce(regionidzip, (
               SELECT regionidzip FROM roll GROUP BY 1 ORDER BY count(regionidzip) DESC, 1 LIMIT 1
           )) AS zip,
           coalesce(propertyzoningdesc, (
               SELECT propertyzoningdesc FROM roll
               GROUP BY 1 ORDER BY count(propertyzoningdesc) DESC, 1 LIMIT 1
           )) AS zoning,
           list_count([
               unitcnt, taxvaluedollarcnt, calculatedfinishedsquarefeet, lotsizesquarefeet,
               regionidzip, length(propertyzoningdesc)
           ]) AS n_before
    FROM roll
)
SELECT id, units AS unitcnt, worth AS taxvaluedollarcnt, area AS calculatedfinishedsquarefeet,
       lot AS lotsizesquarefeet, zip AS regionidzip, zoning AS propertyzoningdesc,
       (list_count([units, worth, area, lot, zip, length(zoning)]) - n_before)::INT AS n_filled
FROM filled
