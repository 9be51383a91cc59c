-- Calendar date of each line's date field, NULL when it is not one.
WITH f AS (
  SELECT file_id FROM station_files
  WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), l AS (
  SELECT sl.file_id, sl.line_no, regexp_replace(sl.line, '\r$', '') AS text
  FROM station_lines sl JOIN f USING (file_id)
), p AS (
  SELECT file_id, line_no, trim(string_split(text, chr(9))[1], ' ') AS date_text
  FROM l WHERE trim(text, ' ') <> ''
)
SELECT file_id, line_no, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{8}')
            THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END AS date
FROM p
