SELECT date_trunc('hour', created_ts) AS hour_window_start, domain, count(*) FILTER (is_history) AS history_count,
       count(*) AS page_count
FROM (
  SELECT created_ts, domain, true AS is_history FROM page_events
  UNION ALL
  SELECT created_ts, domain, false FROM logged_events
)
WHERE domain IS NOT NULL AND created_ts IS NOT NULL
GROUP BY ALL
