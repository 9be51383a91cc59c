-- Raw fields of every non-blank line of the station files.
WITH f AS (
  SELECT file_id FROM station_files
  WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), l AS (
  SELECT sl.file_id, sl.line_no, regexp_replace(sl.line, '\r$', '') AS text
  FROM station_lines sl JOIN f USING (file_id)
), p AS (
  SELECT file_id, line_no, string_split(text, chr(9)) AS parts FROM l WHERE trim(text, ' ') <> ''
)
SELECT file_id, line_no,
       trim(parts[1], ' ') AS date_text,
       CASE WHEN len(parts) >= 2 THEN trim(parts[2], ' ') END AS max_text,
       CASE WHEN len(parts) >= 3 THEN trim(parts[3], ' ') END AS min_text,
       CASE WHEN len(parts) >= 4 THEN trim(parts[4], ' ') END AS precip_text,
       CASE WHEN len(parts) >= 5 THEN array_to_string(list_slice(parts, 5, len(parts)), chr(9)) END AS overflow
FROM p
