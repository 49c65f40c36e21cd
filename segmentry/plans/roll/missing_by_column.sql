-- The roll's columns ranked by how many values they lack.
SELECT column_name, count(*) FILTER (NOT is_filled) AS "count",
       count(*) FILTER (NOT is_filled) / count(*) AS "percent",
       (row_number() OVER (ORDER BY count(*) FILTER (is_filled), column_name))::INT AS sort_position
FROM ${listing_cells}
GROUP BY column_name
