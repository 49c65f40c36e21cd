-- The sold parcels with their county and their zip area.
SELECT *, ${county_name} AS county, trunc(regionidzip)::BIGINT AS zip FROM ${sold_parcels}
