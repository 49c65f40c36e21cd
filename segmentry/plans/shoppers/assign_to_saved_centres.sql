-- Each shopper's nearest standing segment.
WITH distances AS (
    SELECT customer_id, [
        pow(age::DOUBLE - c[1], 2) + pow(annual_income::DOUBLE - c[2], 2)
        + pow(spending_score::DOUBLE - c[3], 2)
        FOR c IN [[25, 40, 75], [45, 90, 50], [60, 40, 25]]
    ] AS d
    FROM shoppers
)
SELECT customer_id,
       CASE list_min(d) WHEN d[1] THEN 0 WHEN d[2] THEN 1 WHEN d[3] THEN 2 END AS "cluster",
       list_min(d) AS squared_distance
FROM distances
