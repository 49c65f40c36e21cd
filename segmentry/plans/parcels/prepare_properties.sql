-- The prepared parcels with their error and their derived columns.
SELECT * EXCLUDE (n_kept_columns, is_complete) FROM ${prepared_parcels}
