-- The parcels of the enclosing query's table "judged" that are half filled in its half-filled
-- columns, with the number of those columns and of their own gaps in them.
WITH cells AS (
    UNPIVOT (SELECT parcelid AS parcel, COLUMNS(*) IS NOT NULL FROM judged)
    ON COLUMNS(* EXCLUDE (parcel)) INTO NAME column_name VALUE is_filled
), kept AS (
    SELECT column_name FROM cells
    GROUP BY column_name
    HAVING count(*) FILTER (is_filled) >= round_even(count(*) / 2, 0)
)
SELECT parcel AS parcelid, count(*)::INT AS n_kept_columns,
       (count(*) FILTER (NOT is_filled))::INT AS n_missing
FROM cells JOIN kept USING (column_name)
GROUP BY parcel
HAVING count(*) FILTER (is_filled) >= round_even(count(*) / 2, 0)
