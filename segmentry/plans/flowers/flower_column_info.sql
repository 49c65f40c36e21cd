-- The flower table's columns with their types and numbers of values.
WITH summarized AS (
    SELECT flower_id, if(isnan(COLUMNS('.*al_.*')), NULL, COLUMNS('.*al_.*')), species FROM flowers
)
SELECT column_no, column_name, data_type, n_values FROM ${column_summary}
