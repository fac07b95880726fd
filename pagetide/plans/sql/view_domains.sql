SELECT domain, created_ts AS created_at, page_id
FROM page_events
WHERE domain IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY arrival_seq) = 1
