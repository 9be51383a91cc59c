-- The ledger after recording every accepted station file name under
-- weather_data (appended to assessed_lines.sql).
, accepted AS (
  SELECT DISTINCT f.file_name FROM f
  WHERE f.file_id IN (SELECT file_id FROM station_lines)
    AND f.file_id NOT IN (SELECT file_id FROM rejected)
)
SELECT file_name, target_table FROM checkpoints
UNION
SELECT file_name, 'weather_data' AS target_table FROM accepted
