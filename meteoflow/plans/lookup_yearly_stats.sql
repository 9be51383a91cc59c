-- First page of stored statistics of the busiest station, in year order.
WITH top AS (
  SELECT station_id FROM weather_data GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
)
SELECT s.station_id, s.year, s.avg_max_temp, s.avg_min_temp, s.total_precipitation
FROM weather_yearly_stats s JOIN top USING (station_id)
ORDER BY s.station_id, s.year
LIMIT 10
