-- The shopper measures' histograms before and after min-max scaling, in integer arithmetic.
WITH measures AS (
    SELECT "variable" AS column_name, "value"::BIGINT AS x
    FROM ${melt_shoppers}
    WHERE "value" IS NOT NULL
), staged AS (
    SELECT 'raw' AS stage, *, min(x) OVER () AS lo, greatest(max(x) OVER () - lo, 1) AS span
    FROM measures
    UNION ALL
    SELECT 'scaled', *, min(x) OVER own AS lo, greatest(max(x) OVER own - lo, 1)
    FROM measures
    WINDOW own AS (PARTITION BY column_name)
), counted AS (
    SELECT stage, column_name,
           if(stage = 'raw', lo, 0) AS origin, if(stage = 'raw', span, 1) AS width,
           histogram(least(10 * (x - lo) // span, 9)) AS counts, unnest(range(10))::INT AS bin
    FROM staged
    GROUP BY stage, column_name, lo, span
)
SELECT stage, column_name, bin, origin + bin * width / 10 AS lower_edge,
       origin + (bin + 1) * width / 10 AS upper_edge, coalesce(counts[bin], 0)::BIGINT AS n_rows
FROM counted
