-- The box plot of the errors in each county.
WITH placed AS (SELECT county AS area, logerror FROM ${parcel_errors})
SELECT area AS county, * EXCLUDE (area) FROM ${error_boxes}
