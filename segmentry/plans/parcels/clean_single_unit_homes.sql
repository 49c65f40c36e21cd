-- The single-unit homes that are left after pruning sparse columns and rows.
WITH judged AS (SELECT * FROM ${acquire_properties} WHERE ${is_single_unit})
SELECT parcelid, propertylandusedesc, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet,
       unitcnt, logerror, n_kept_columns, n_missing, n_missing = 0 AS is_complete
FROM judged JOIN ${half_filled_parcels} USING (parcelid)
