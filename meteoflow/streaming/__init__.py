"""streaming of the meteoflow library."""
