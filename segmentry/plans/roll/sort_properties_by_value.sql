-- Every listing's rank by assessed value.
SELECT id, parcelid, taxvaluedollarcnt,
       row_number() OVER (ORDER BY taxvaluedollarcnt DESC NULLS LAST, id) AS sort_position
FROM ${listings}
