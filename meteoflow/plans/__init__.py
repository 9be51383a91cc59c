"""plans of the meteoflow library."""
