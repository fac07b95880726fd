SELECT date_trunc('hour', created_ts) AS hour_window_start, domain, count(*) AS page_count
FROM page_events
WHERE domain IS NOT NULL AND created_ts IS NOT NULL
GROUP BY ALL
