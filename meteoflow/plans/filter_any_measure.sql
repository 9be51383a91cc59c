-- Stored observations with at least one measure.
SELECT station_id, date, max_temp, min_temp, precipitation
FROM weather_data
WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL
