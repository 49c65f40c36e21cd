-- The shape and the statistics of each column of the enclosing query's table "summarized".
WITH described AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type,
           data_type IN ('int', 'bigint', 'double') AS is_numeric
    FROM (DESCRIBE SELECT * FROM summarized)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM summarized)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
), numbers AS (
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM (SELECT *, try_cast(cell AS DOUBLE) AS x FROM cells) JOIN described USING (column_name)
    WHERE is_numeric
    GROUP BY column_name
), texts AS (
    SELECT column_name, sum(freq) AS n, count(*) AS n_unique,
           first(cell ORDER BY freq DESC, cell) AS top_value, max(freq) AS top_freq
    FROM (SELECT *, count(*) AS freq FROM cells GROUP BY ALL) JOIN described USING (column_name)
    WHERE NOT is_numeric
    GROUP BY column_name
)
SELECT column_name, column_no, data_type, (SELECT count(*) FROM summarized) AS n_rows,
       (count(*) OVER ())::INT AS n_columns, coalesce(numbers.n, texts.n, 0)::BIGINT AS n_values,
       mean, std, min_value, q1, q2, q3, max_value,
       if(is_numeric, NULL, coalesce(n_unique, 0)) AS n_unique, top_value, top_freq
FROM described LEFT JOIN numbers USING (column_name) LEFT JOIN texts USING (column_name)
