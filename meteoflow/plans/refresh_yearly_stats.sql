-- Stored statistics after upserting a full recomputation: recomputed
-- station-years take the new values, other stored rows stay.
WITH fresh AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year,
         CAST(SUM(CAST(max_temp AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(max_temp), 0) AS avg_max_temp,
         CAST(SUM(CAST(min_temp AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(min_temp), 0) AS avg_min_temp,
         CAST(COALESCE(SUM(CAST(precipitation AS DECIMAL(18, 6))), 0) AS DOUBLE) AS total_precipitation
  FROM weather_data
  WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM fresh
UNION ALL
SELECT s.station_id, s.year, s.avg_max_temp, s.avg_min_temp, s.total_precipitation
FROM weather_yearly_stats s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.station_id = s.station_id AND f.year = s.year)
