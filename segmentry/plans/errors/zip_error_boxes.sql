-- The box plot of the errors in each zip area.
WITH placed AS (SELECT zip AS area, logerror FROM ${parcel_errors})
SELECT area AS zip, * EXCLUDE (area) FROM ${error_boxes}
