SELECT date_trunc('hour', created_ts) AS time_window_start,
       date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS time_window_end,
       user_id, user_name, count(*) AS page_count
FROM page_events
WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND created_ts IS NOT NULL
GROUP BY ALL
