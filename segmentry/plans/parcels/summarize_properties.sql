-- The shape and the statistics of each column of the working table.
WITH summarized AS ${acquire_properties}
SELECT * EXCLUDE (column_no) FROM ${column_summary}
