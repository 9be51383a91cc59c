-- Runs of days without a reading between two readings of a station.
WITH readings AS (
  SELECT station_id, date, lag(date) OVER (PARTITION BY station_id ORDER BY date) AS before
  FROM weather_data
  WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL
)
SELECT station_id, CAST(before + 1 AS DATE) AS first_day, CAST(date - 1 AS DATE) AS last_day,
       CAST(date - before - 1 AS INTEGER) AS days
FROM readings WHERE date - before > 1
