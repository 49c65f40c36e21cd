-- Z-scores of the single-unit homes that are no upper outliers, after filling with medians.
WITH cells AS (
    SELECT id, parcelid, feature, x
    FROM (SELECT * FROM ${listings} WHERE ${is_single_unit})
    UNPIVOT INCLUDE NULLS (x FOR feature IN (
        calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt
    ))
), fences AS (
    SELECT feature,
           quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS fence
    FROM cells
    GROUP BY feature
), filled AS (
    SELECT id, parcelid, feature, coalesce(x, median(x) OVER (PARTITION BY feature)) AS x
    FROM cells
    WHERE id NOT IN (SELECT id FROM cells JOIN fences USING (feature) WHERE x > fence)
), scored AS (
    SELECT id, parcelid, feature,
           (x - avg(x) OVER own) / coalesce(nullif(stddev_pop(x) OVER own, 0), 1) AS z
    FROM filled
    WINDOW own AS (PARTITION BY feature)
)
SELECT id, parcelid,
       max(z) FILTER (feature = 'calculatedfinishedsquarefeet') AS area_z,
       max(z) FILTER (feature = 'lotsizesquarefeet') AS lot_z,
       max(z) FILTER (feature = 'taxvaluedollarcnt') AS value_z
FROM scored
GROUP BY id, parcelid
