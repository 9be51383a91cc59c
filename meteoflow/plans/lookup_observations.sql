-- Rows 11-35 of the busiest station's observations in date order.
WITH top AS (
  SELECT station_id FROM weather_data GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
)
SELECT w.station_id, w.date, w.max_temp, w.min_temp, w.precipitation
FROM weather_data w JOIN top USING (station_id)
ORDER BY w.station_id, w.date
LIMIT 25 OFFSET 10
