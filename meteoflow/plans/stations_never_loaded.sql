-- Stations whose every file is rejected or has no lines (appended to
-- assessed_lines.sql). The wording of the reason is left out.
, judged AS (
  SELECT s.file_name, s.file_id, s.delivery_id, s.arrived_at,
         s.file_id IN (SELECT file_id FROM rejected) AS is_rejected,
         s.file_id IN (SELECT file_id FROM station_lines) AS filled
  FROM station_files s
  WHERE s.file_id IN (SELECT file_id FROM f)
    AND s.file_name NOT IN (SELECT file_name FROM checkpoints WHERE target_table = 'weather_data')
)
SELECT regexp_replace(file_name, '\.txt$', '') AS station_id, COUNT(*) AS arrivals,
       arg_max(file_id, (is_rejected, arrived_at, file_id)) AS file_id,
       arg_max(delivery_id, (is_rejected, arrived_at, file_id)) AS delivery_id
FROM judged GROUP BY file_name
HAVING NOT bool_or(filled AND NOT is_rejected)
