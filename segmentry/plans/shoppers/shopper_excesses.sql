-- For each shopper and measure, its upper fence and how far the value lies above it.
SELECT customer_id, "variable", q[2] + 1.5 * (q[2] - q[1]) AS upper_bound,
       if("value" < upper_bound, 0, "value" - upper_bound) AS excess
FROM (
    SELECT *, quantile_cont("value"::DOUBLE, [0.25, 0.75]) OVER (PARTITION BY "variable") AS q
    FROM ${melt_shoppers}
)
