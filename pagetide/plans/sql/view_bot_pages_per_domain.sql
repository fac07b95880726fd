SELECT date_trunc('hour', created_ts) AS time_window_start,
       date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS time_window_end,
       domain, count(*) AS pages_by_bots
FROM page_events
WHERE domain IS NOT NULL AND created_ts IS NOT NULL AND is_bot
GROUP BY ALL
