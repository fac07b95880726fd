WITH counts AS (
  SELECT date_trunc('hour', created_ts) AS hour_start, domain, count(*) AS pages
  FROM page_events WHERE domain IS NOT NULL GROUP BY ALL
), lists AS (
  SELECT hour_start, list(map([domain], [pages]) ORDER BY domain) AS entries FROM counts GROUP BY ALL
)
SELECT hour_start, strftime(hour_start, '%H:%M') AS time_start,
       strftime(hour_start + INTERVAL 1 HOUR, '%H:%M') AS time_end, coalesce(entries, []) AS statistics
FROM range(TIMESTAMPTZ '2024-01-15 05:00:00+00', TIMESTAMPTZ '2024-01-15 11:00:00+00', INTERVAL 1 HOUR) AS h(hour_start)
LEFT JOIN lists USING (hour_start)
