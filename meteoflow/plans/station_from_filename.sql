-- Station identifier of each distinct station file name.
SELECT DISTINCT file_name, regexp_replace(file_name, '\.txt$', '') AS station_id
FROM station_files
WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
