-- The shape and the statistics of each column of the shoppers.
WITH summarized AS (SELECT * FROM shoppers)
SELECT * FROM ${column_summary}
