-- The shopper measures in long form, missing values included.
SELECT customer_id, "variable", "value"
FROM shoppers
UNPIVOT INCLUDE NULLS ("value" FOR "variable" IN (age, annual_income, spending_score))
