-- Days stored and days carrying each measure, per station and year.
SELECT station_id, CAST(year(date) AS INTEGER) AS year,
       COUNT(*) AS days,
       COUNT(*) FILTER (WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL) AS days_with_any,
       COUNT(max_temp) AS max_temp_days,
       COUNT(min_temp) AS min_temp_days,
       COUNT(precipitation) AS precipitation_days
FROM weather_data
GROUP BY 1, 2
