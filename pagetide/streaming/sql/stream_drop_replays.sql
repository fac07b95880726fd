SELECT domain, page_id, log_partition, log_offset, created_ts, user_id, user_name, is_bot, page_title
FROM logged_events
WHERE domain IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY arrival_seq) = 1
