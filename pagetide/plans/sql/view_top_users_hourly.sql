SELECT date_trunc('hour', created_ts) AS time_window_start,
       date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS time_window_end,
       user_id, first(user_name ORDER BY arrival_seq) AS user_name, count(*) AS page_count
FROM page_events
WHERE domain IS NOT NULL AND created_ts IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
