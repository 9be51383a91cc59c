-- Every non-blank line of every station file, split and assessed: the shared
-- first part of the cleaning statements.
WITH f AS (
  SELECT file_id, file_name, delivery_id FROM station_files
  WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), l AS (
  SELECT sl.file_id, sl.line_no, regexp_replace(sl.line, '\r$', '') AS text
  FROM station_lines sl JOIN f USING (file_id)
), p AS (
  SELECT file_id, line_no, string_split(text, chr(9)) AS parts FROM l WHERE trim(text, ' ') <> ''
), t AS (
  SELECT file_id, line_no, len(parts) AS n,
         trim(parts[1], ' ') AS d,
         CASE WHEN len(parts) >= 2 THEN trim(parts[2], ' ') END AS a,
         CASE WHEN len(parts) >= 3 THEN trim(parts[3], ' ') END AS b,
         CASE WHEN len(parts) >= 4 THEN trim(parts[4], ' ') END AS c,
         CASE WHEN len(parts) >= 5 THEN array_to_string(list_slice(parts, 5, len(parts)), chr(9)) END AS overflow
  FROM p
), j AS (
  SELECT file_id, line_no,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(a AS DOUBLE) <> -9999 THEN CAST(a AS DOUBLE) / 10 END AS max_temp,
    CASE WHEN regexp_full_match(b, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(b AS DOUBLE) <> -9999 THEN CAST(b AS DOUBLE) / 10 END AS min_temp,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND CAST(c AS DOUBLE) <> -9999 THEN CAST(c AS DOUBLE) / 10 END AS precipitation,
    n < 3
    OR (overflow IS NOT NULL AND regexp_replace(overflow, '[ \t]', '', 'g') <> '')
    OR (a IS NOT NULL AND a NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AND NOT regexp_full_match(a, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    OR (b IS NOT NULL AND b NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AND NOT regexp_full_match(b, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    OR (c IS NOT NULL AND c NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AND NOT regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    AS bad_fields
  FROM t
), assessed AS (
  SELECT j.*, bad_fields OR date IS NULL AS bad FROM j
), rejected AS (
  SELECT file_id FROM assessed GROUP BY file_id
  HAVING bool_or(bad) OR count(date) > count(DISTINCT date)
), clean AS (
  SELECT assessed.file_id, assessed.line_no, regexp_replace(f.file_name, '\.txt$', '') AS station_id,
         assessed.date, assessed.max_temp, assessed.min_temp, assessed.precipitation
  FROM assessed JOIN f USING (file_id)
  WHERE assessed.file_id NOT IN (SELECT file_id FROM rejected)
)
