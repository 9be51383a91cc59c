"""sources of the meteoflow library."""
