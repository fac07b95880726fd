SELECT date_trunc('hour', created_ts) AS hour_window_start, domain, count(*) FILTER (was_there) AS previous_count,
       count(*) AS page_count
FROM (SELECT *, arrived_at < TIMESTAMPTZ '2024-01-08 00:00:00+00' AS was_there FROM page_events)
WHERE domain IS NOT NULL AND created_ts IS NOT NULL AND (
  was_there
  OR created_ts >= TIMESTAMPTZ '2024-01-05 06:00:00+00' AND created_ts < TIMESTAMPTZ '2024-01-08 18:00:00+00'
)
GROUP BY ALL
