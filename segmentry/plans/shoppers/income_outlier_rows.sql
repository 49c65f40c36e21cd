-- The shoppers whose income is above its fence.
SELECT shoppers.*, upper_bound, excess
FROM shoppers JOIN ${shopper_excesses} USING (customer_id)
WHERE "variable" = 'annual_income' AND excess > 0
