SELECT user_id, page_id, page_title, domain, is_bot
FROM page_events
WHERE user_id IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY arrival_seq DESC) = 1
