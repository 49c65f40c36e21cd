"""Jobs on a shopping centre's loyalty card customers."""
