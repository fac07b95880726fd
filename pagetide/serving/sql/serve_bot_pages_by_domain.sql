SELECT domain, count(*) AS created_by_bots, '05:00' AS time_start, '11:00' AS time_end
FROM page_events
WHERE is_bot AND domain IN (SELECT domain FROM page_events WHERE page_id IS NOT NULL)
  AND created_ts >= TIMESTAMPTZ '2024-01-15 05:00:00+00' AND created_ts < TIMESTAMPTZ '2024-01-15 11:00:00+00'
GROUP BY domain
