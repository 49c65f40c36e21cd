-- Each parcel's first listing that has both coordinates.
SELECT DISTINCT ON (parcelid) * EXCLUDE (id)
FROM ${listings}
WHERE latitude + longitude IS NOT NULL
ORDER BY parcelid, id
