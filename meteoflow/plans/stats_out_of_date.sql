-- Station-years where stored and recomputed statistics disagree.
WITH fresh AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year,
         AVG(max_temp) AS avg_max_temp, AVG(min_temp) AS avg_min_temp,
         COALESCE(SUM(precipitation), 0.0) AS total_precipitation
  FROM weather_data
  WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL
  GROUP BY 1, 2
), pairs AS (
  SELECT COALESCE(s.station_id, f.station_id) AS station_id, COALESCE(s.year, f.year) AS year,
         s.station_id IS NOT NULL AS stored, f.station_id IS NOT NULL AS recomputed,
         s.avg_max_temp AS a1, f.avg_max_temp AS b1, s.avg_min_temp AS a2, f.avg_min_temp AS b2,
         s.total_precipitation AS a3, f.total_precipitation AS b3
  FROM weather_yearly_stats s FULL OUTER JOIN fresh f ON s.station_id = f.station_id AND s.year = f.year
), assessed AS (
  SELECT station_id, year,
    CASE WHEN NOT stored THEN 'new'
         WHEN NOT recomputed THEN 'stale'
         WHEN (CASE WHEN a1 IS NULL OR b1 IS NULL THEN (a1 IS NULL) <> (b1 IS NULL) ELSE abs(a1 - b1) > 1e-9 * greatest(abs(a1), abs(b1)) END)
           OR (CASE WHEN a2 IS NULL OR b2 IS NULL THEN (a2 IS NULL) <> (b2 IS NULL) ELSE abs(a2 - b2) > 1e-9 * greatest(abs(a2), abs(b2)) END)
           OR (CASE WHEN a3 IS NULL OR b3 IS NULL THEN (a3 IS NULL) <> (b3 IS NULL) ELSE abs(a3 - b3) > 1e-9 * greatest(abs(a3), abs(b3)) END)
         THEN 'changed' END AS status
  FROM pairs
)
SELECT station_id, year, status FROM assessed WHERE status IS NOT NULL
