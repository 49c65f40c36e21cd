-- The sold parcels' histograms of bedrooms, floor area, error and assessed value.
WITH measures AS (
    SELECT column_name, x
    FROM ${sold_parcels}
    UNPIVOT (x FOR column_name IN (
        bedroomcnt, calculatedfinishedsquarefeet, logerror, taxvaluedollarcnt
    ))
), axes AS (
    SELECT column_name, if(column_name = 'bedroomcnt', 10, 100) AS n_bins,
           if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM measures
    GROUP BY column_name
), binned AS (
    SELECT column_name, least(floor((x - lo) * n_bins / (hi - lo)), n_bins - 1)::INT AS bin, x
    FROM measures JOIN axes USING (column_name)
)
SELECT column_name, bin, lo + bin * (hi - lo) / n_bins AS lower_edge,
       lo + (bin + 1) * (hi - lo) / n_bins AS upper_edge, count(x) AS n_rows
FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM axes)
LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
