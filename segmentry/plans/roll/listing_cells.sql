-- One row per listing and column other than the row id, saying whether it holds a value.
UNPIVOT (SELECT id, COLUMNS(* EXCLUDE (id)) IS NOT NULL FROM ${listings})
ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE is_filled
