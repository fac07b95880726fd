SELECT page_id, domain, page_title
FROM page_events
WHERE page_id IS NOT NULL AND domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id, domain ORDER BY arrival_seq) = 1
