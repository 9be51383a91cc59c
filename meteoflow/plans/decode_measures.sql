-- Measures in whole units; missing spellings and -9999 are NULL, and a
-- field that is neither a missing token nor a number sets bad.
WITH f AS (
  SELECT file_id FROM station_files
  WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), l AS (
  SELECT sl.file_id, sl.line_no, regexp_replace(sl.line, '\r$', '') AS text
  FROM station_lines sl JOIN f USING (file_id)
), p AS (
  SELECT file_id, line_no, string_split(text, chr(9)) AS parts FROM l WHERE trim(text, ' ') <> ''
), t AS (
  SELECT file_id, line_no,
         CASE WHEN len(parts) >= 2 THEN trim(parts[2], ' ') END AS a,
         CASE WHEN len(parts) >= 3 THEN trim(parts[3], ' ') END AS b,
         CASE WHEN len(parts) >= 4 THEN trim(parts[4], ' ') END AS c
  FROM p
)
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(a, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(a AS DOUBLE) <> -9999 THEN CAST(a AS DOUBLE) / 10 END AS max_temp,
  CASE WHEN regexp_full_match(b, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(b AS DOUBLE) <> -9999 THEN CAST(b AS DOUBLE) / 10 END AS min_temp,
  CASE WHEN regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(c AS DOUBLE) <> -9999 THEN CAST(c AS DOUBLE) / 10 END AS precipitation,
  COALESCE(
    (a IS NOT NULL AND a NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AND NOT regexp_full_match(a, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    OR (b IS NOT NULL AND b NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AND NOT regexp_full_match(b, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    OR (c IS NOT NULL AND c NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AND NOT regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')),
    false) AS bad
FROM t
