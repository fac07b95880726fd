SELECT log_partition, log_offset, appended_at, created_ts, domain, user_id, user_name, is_bot, page_id, page_title
FROM logged_events
WHERE created_ts IS NOT NULL OR is_bot IS NOT NULL
   OR coalesce(domain, user_id, user_name, page_id, page_title) IS NOT NULL
