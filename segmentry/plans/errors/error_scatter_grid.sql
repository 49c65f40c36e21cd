-- Count grids of the error against floor area and lot size, by county.
WITH pairs AS (
    SELECT measure, county, x, logerror AS y
    FROM ${parcel_errors}
    UNPIVOT (x FOR measure IN (calculatedfinishedsquarefeet, lotsizesquarefeet))
    WHERE logerror IS NOT NULL
), axes AS (
    SELECT measure,
           if(min(x) = max(x), 0.5, 0) AS x_pad, min(x) - x_pad AS x_lo, max(x) + x_pad AS x_hi,
           if(min(y) = max(y), 0.5, 0) AS y_pad, min(y) - y_pad AS y_lo, max(y) + y_pad AS y_hi
    FROM pairs
    GROUP BY measure
), cells AS (
    SELECT measure, county,
           least(floor((x - x_lo) * 50 / (x_hi - x_lo)), 49)::INT AS x_bin,
           least(floor((y - y_lo) * 50 / (y_hi - y_lo)), 49)::INT AS y_bin,
           x_lo + x_bin * (x_hi - x_lo) / 50 AS x_lower,
           y_lo + y_bin * (y_hi - y_lo) / 50 AS y_lower
    FROM pairs JOIN axes USING (measure)
)
SELECT *, count(*) AS n_parcels FROM cells GROUP BY ALL
