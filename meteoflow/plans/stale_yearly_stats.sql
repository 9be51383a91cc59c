-- Stored station-years without any measured day in the observations.
SELECT s.station_id, s.year, s.avg_max_temp, s.avg_min_temp, s.total_precipitation
FROM weather_yearly_stats s
WHERE NOT EXISTS (
  SELECT 1 FROM weather_data w
  WHERE w.station_id = s.station_id AND year(w.date) = s.year
    AND (w.max_temp IS NOT NULL OR w.min_temp IS NOT NULL OR w.precipitation IS NOT NULL))
