-- Station files with a line whose date is missing or repeated (appended to
-- assessed_lines.sql).
, per_file AS (
  SELECT file_id, bool_or(date IS NULL) AS null_key, count(date) > count(DISTINCT date) AS duplicate_key
  FROM assessed GROUP BY file_id
)
SELECT p.file_id, f.file_name, 'null_key' AS problem FROM per_file p JOIN f USING (file_id) WHERE null_key
UNION ALL
SELECT p.file_id, f.file_name, 'duplicate_key' AS problem FROM per_file p JOIN f USING (file_id) WHERE duplicate_key
