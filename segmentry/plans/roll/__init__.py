"""Jobs on the raw assessor property roll. Duplicate listings of a parcel are counted separately."""
