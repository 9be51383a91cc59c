"""functions of the meteoflow library."""
