-- The first five listings as text, one row per column.
WITH first_rows AS (
    SELECT row_number() OVER (ORDER BY id) AS row_no, COLUMNS(* EXCLUDE (id))::VARCHAR
    FROM ${listings}
    QUALIFY row_no <= 5
), cells AS (
    UNPIVOT first_rows ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE raw
), shown AS (
    SELECT column_name, (ordinal_position - 2)::INT AS column_no, row_no,
           if(data_type = 'DOUBLE', format('{:,.2f}', try_cast(raw AS DOUBLE)), raw) AS cell
    FROM information_schema.columns LEFT JOIN cells USING (column_name)
    WHERE table_name = 'properties_2017' AND column_name <> 'id'
)
SELECT column_name, column_no,
       max(cell) FILTER (row_no = 1) AS row_1,
       max(cell) FILTER (row_no = 2) AS row_2,
       max(cell) FILTER (row_no = 3) AS row_3,
       max(cell) FILTER (row_no = 4) AS row_4,
       max(cell) FILTER (row_no = 5) AS row_5
FROM shown
GROUP BY column_name, column_no
