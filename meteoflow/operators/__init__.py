"""operators of the meteoflow library."""
