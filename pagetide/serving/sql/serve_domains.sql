SELECT CAST(row_number() OVER (ORDER BY domain) AS INTEGER) AS place, domain
FROM page_events
WHERE domain IS NOT NULL AND page_id IS NOT NULL
GROUP BY domain
