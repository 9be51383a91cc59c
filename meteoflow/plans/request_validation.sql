-- Status of each distinct logged call: ok or the first failing check.
WITH r AS (
  SELECT DISTINCT request_id, endpoint, station_id, date, year, page_limit, page_offset FROM api_requests
), s AS (
  SELECT *, CASE WHEN endpoint = '/api/weather' THEN date ELSE year END AS second FROM r
)
SELECT request_id, endpoint,
  CASE
    WHEN (station_id IS NULL OR station_id = '') AND (second IS NULL OR second = '') THEN 'no_filter'
    WHEN endpoint = '/api/weather' AND date IS NOT NULL AND date <> ''
         AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
    WHEN endpoint <> '/api/weather' AND year IS NOT NULL AND year <> ''
         AND NOT regexp_full_match(year, '-?[0-9]+') THEN 'bad_year'
    WHEN page_limit IS NOT NULL AND NOT regexp_full_match(page_limit, '[0-9]+') THEN 'bad_limit'
    WHEN page_offset IS NOT NULL AND NOT regexp_full_match(page_offset, '[0-9]+') THEN 'bad_offset'
    ELSE 'ok'
  END AS status
FROM s
