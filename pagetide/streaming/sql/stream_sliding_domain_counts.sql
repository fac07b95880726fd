SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, domain, count(*) AS page_count,
       count(*) FILTER (is_bot) AS pages_by_bots
FROM (
  SELECT date_trunc('hour', created_ts) - to_hours(unnest(range(6))) AS window_start, domain, is_bot
  FROM logged_events
  WHERE domain IS NOT NULL AND created_ts IS NOT NULL
)
GROUP BY ALL
