-- Yearly statistics per station; sums go through DECIMAL so the result does
-- not depend on summation order.
SELECT station_id,
       CAST(year(date) AS INTEGER) AS year,
       CAST(SUM(CAST(max_temp AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(max_temp), 0) AS avg_max_temp,
       CAST(SUM(CAST(min_temp AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(min_temp), 0) AS avg_min_temp,
       CAST(COALESCE(SUM(CAST(precipitation AS DECIMAL(18, 6))), 0) AS DOUBLE) AS total_precipitation
FROM weather_data
WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL
GROUP BY 1, 2
