-- The box plot of the errors in each area of the enclosing query's table "placed".
WITH boxed AS (
    SELECT area, logerror, quantile_cont(logerror, [0.25, 0.5, 0.75]) OVER (PARTITION BY area) AS q
    FROM placed
    WHERE area IS NOT NULL AND logerror IS NOT NULL
), limited AS (
    SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high FROM boxed
)
SELECT area, count(*) AS n_parcels, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       min(logerror) FILTER (logerror >= low) AS whisker_low,
       max(logerror) FILTER (logerror <= high) AS whisker_high,
       count(*) FILTER (logerror < low) AS n_below, count(*) FILTER (logerror > high) AS n_above
FROM limited
GROUP BY area, q
