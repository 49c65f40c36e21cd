-- Every data line of the shopper exports with its status and, if good, its values.
WITH matched AS (
    SELECT line_id, file_name,
           regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*)){5}') AS is_shaped,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)', 1)] AS texts
    FROM shopper_csv_lines
    WHERE raw_line NOT IN ('', 'customer_id,gender,age,annual_income,spending_score')
), converted AS (
    SELECT *, [try_cast(regexp_extract(field, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)
               FOR field IN texts] AS numbers,
           try_cast(numbers[3:5] AS INT[]) AS measures,
           CASE WHEN NOT is_shaped THEN 'bad_shape'
                WHEN numbers[1] IS NULL OR list_count(measures) < list_count(texts[3:5])
                THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM matched
)
SELECT line_id, file_name, status,
       if(status = 'ok', numbers[1], NULL) AS customer_id,
       if(status = 'ok', texts[2], NULL) AS gender,
       if(status = 'ok', measures[1], NULL) AS age,
       if(status = 'ok', measures[2], NULL) AS annual_income,
       if(status = 'ok', measures[3], NULL) AS spending_score
FROM converted
