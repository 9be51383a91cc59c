-- Station-days carried by two or more accepted files (appended to
-- assessed_lines.sql); NULL equals NULL when counting value sets.
SELECT station_id, date, count(DISTINCT file_id) AS n_files,
       count(DISTINCT coalesce(CAST(max_temp AS VARCHAR), '~') || '|' || coalesce(CAST(min_temp AS VARCHAR), '~')
                      || '|' || coalesce(CAST(precipitation AS VARCHAR), '~')) AS n_versions
FROM clean
GROUP BY station_id, date
HAVING count(DISTINCT file_id) > 1
