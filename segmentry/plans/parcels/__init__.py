"""Jobs on sold parcels, from acquisition to model-ready tables."""
