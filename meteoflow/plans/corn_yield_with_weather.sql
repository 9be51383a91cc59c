-- Corn yield of each year beside the weather of all stations.
SELECT y.year, y.corn_yield,
       COUNT(DISTINCT w.station_id) FILTER (WHERE w.max_temp IS NOT NULL OR w.min_temp IS NOT NULL OR w.precipitation IS NOT NULL) AS stations,
       AVG(w.max_temp) AS avg_max_temp, AVG(w.min_temp) AS avg_min_temp, AVG(w.precipitation) AS avg_precipitation
FROM (SELECT DISTINCT year, corn_yield FROM corn_yield) y
LEFT JOIN weather_data w ON year(w.date) = y.year
GROUP BY 1, 2
