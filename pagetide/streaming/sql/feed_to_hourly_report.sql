SELECT hour_start, strftime(hour_start, '%H:%M') AS time_start,
       strftime(hour_start + INTERVAL 1 HOUR, '%H:%M') AS time_end, domain, count(domain) AS page_count
FROM range(TIMESTAMPTZ '2024-01-15 05:00:00+00', TIMESTAMPTZ '2024-01-15 11:00:00+00', INTERVAL 1 HOUR) AS h(hour_start)
LEFT JOIN routed_frames ON date_trunc('hour', created_ts) = hour_start AND domain IS NOT NULL
GROUP BY ALL
