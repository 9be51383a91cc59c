-- Pages of every valid logged call to /api/weather, by brute force: each call is
-- joined with every matching row, which is fine as a statement of the result.
WITH checked AS (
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
), calls AS (
  SELECT DISTINCT r.request_id, r.station_id, r.date, r.page_limit, r.page_offset
  FROM api_requests r JOIN checked c ON c.request_id = r.request_id
  WHERE c.status = 'ok' AND r.endpoint = '/api/weather'
), c AS (
  SELECT request_id,
         NULLIF(station_id, '') IS NOT NULL AS has_station,
         NULLIF(date, '') IS NOT NULL AS has_second,
         NULLIF(station_id, '') AS f_station,
         TRY_CAST(NULLIF(date, '') AS DATE) AS f_second,
         CASE WHEN page_limit IS NULL THEN 10 ELSE COALESCE(TRY_CAST(page_limit AS BIGINT), 9223372036854775807) END AS lim,
         CASE WHEN page_offset IS NULL THEN 0 ELSE COALESCE(TRY_CAST(page_offset AS BIGINT), 9223372036854775807) END AS off
  FROM calls
), m AS (
  SELECT c.request_id, c.lim, c.off, t.*,
         row_number() OVER (PARTITION BY c.request_id ORDER BY t.station_id, t.date) AS rn
  FROM c JOIN weather_data t
    ON (NOT c.has_station OR t.station_id = c.f_station) AND (NOT c.has_second OR t.date = c.f_second)
)
SELECT request_id, CAST(rn - off AS INTEGER) AS rank, station_id, date, max_temp, min_temp, precipitation
FROM m WHERE rn > off AND rn - off <= lim
