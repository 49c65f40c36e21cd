-- The shoppers as CSV gives them back: with empty text as null.
SELECT * REPLACE (nullif(gender, '') AS gender) FROM shoppers
