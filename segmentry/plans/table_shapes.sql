-- Rows and columns of every source table.
WITH sizes(table_name, n_rows) AS (
    SELECT 'properties_2017', count(*) FROM properties_2017
    UNION ALL SELECT 'predictions_2017', count(*) FROM predictions_2017
    UNION ALL SELECT 'airconditioningtype', count(*) FROM airconditioningtype
    UNION ALL SELECT 'architecturalstyletype', count(*) FROM architecturalstyletype
    UNION ALL SELECT 'buildingclasstype', count(*) FROM buildingclasstype
    UNION ALL SELECT 'heatingorsystemtype', count(*) FROM heatingorsystemtype
    UNION ALL SELECT 'propertylandusetype', count(*) FROM propertylandusetype
    UNION ALL SELECT 'storytype', count(*) FROM storytype
    UNION ALL SELECT 'typeconstructiontype', count(*) FROM typeconstructiontype
    UNION ALL SELECT 'shoppers', count(*) FROM shoppers
    UNION ALL SELECT 'shopper_csv_lines', count(*) FROM shopper_csv_lines
    UNION ALL SELECT 'flowers', count(*) FROM flowers
)
SELECT table_name, n_rows, count(*)::INT AS n_columns,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY table_name, n_rows
