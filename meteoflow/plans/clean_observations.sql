-- Typed rows of every accepted station file (appended to assessed_lines.sql).
SELECT file_id, line_no, station_id, date, max_temp, min_temp, precipitation FROM clean
