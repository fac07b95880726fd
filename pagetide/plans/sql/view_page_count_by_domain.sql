SELECT domain, count(*) AS page_count
FROM page_events
WHERE domain IS NOT NULL AND page_id IS NOT NULL
GROUP BY ALL
