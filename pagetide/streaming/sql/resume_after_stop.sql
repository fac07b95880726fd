SELECT domain, count(*) FILTER (appended_at < TIMESTAMPTZ '2024-01-15 00:00:00+00') AS count_at_stop,
       count(*) AS page_count
FROM raw_messages
WHERE domain IS NOT NULL AND page_id IS NOT NULL
GROUP BY ALL
