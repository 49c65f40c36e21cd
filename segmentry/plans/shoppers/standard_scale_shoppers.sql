-- The shopper measures as z-scores.
WITH scored AS (
    SELECT customer_id, "variable",
           ("value" - avg("value") OVER own) / coalesce(nullif(stddev_pop("value") OVER own, 0), 1)
               AS z
    FROM ${melt_shoppers}
    WINDOW own AS (PARTITION BY "variable")
)
SELECT customer_id,
       max(z) FILTER ("variable" = 'age') AS age_z,
       max(z) FILTER ("variable" = 'annual_income') AS annual_income_z,
       max(z) FILTER ("variable" = 'spending_score') AS spending_score_z
FROM scored
GROUP BY customer_id
