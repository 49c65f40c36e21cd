-- The shoppers with each measure's excess over its fence.
SELECT shoppers.*,
       max(excess) FILTER ("variable" = 'age') AS age_outliers,
       max(excess) FILTER ("variable" = 'annual_income') AS annual_income_outliers,
       max(excess) FILTER ("variable" = 'spending_score') AS spending_score_outliers
FROM shoppers JOIN ${shopper_excesses} USING (customer_id)
GROUP BY ALL
