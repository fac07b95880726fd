SELECT user_id, user_name, domain, page_id, appended_at AS first_seen
FROM logged_events
WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_user_pages)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) = 1
