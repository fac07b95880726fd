SELECT 'top_users_page_creation' AS table_name, 'no_user' AS reason, count(*) AS event_count
FROM logged_events WHERE domain IS NOT NULL AND created_ts IS NOT NULL AND user_id IS NULL
UNION ALL
SELECT 'user_activity', 'no_time', count(*)
FROM logged_events WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND created_ts IS NULL
