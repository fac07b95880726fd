WITH e AS (SELECT *, date_trunc('hour', created_ts) AS h FROM logged_events)
SELECT 'pages_per_domain_by_hour' AS table_name, count(DISTINCT (h, domain)) AS row_count, count(*) AS counted_events
FROM e WHERE h IS NOT NULL AND domain IS NOT NULL
UNION ALL
SELECT 'bot_pages_per_domain_summary', count(DISTINCT (h, domain)), count(*)
FROM e WHERE h IS NOT NULL AND domain IS NOT NULL AND is_bot
UNION ALL
SELECT 'top_users_page_creation', count(DISTINCT (h, user_id)), count(*)
FROM e WHERE h IS NOT NULL AND domain IS NOT NULL AND user_id IS NOT NULL
UNION ALL
SELECT 'domains', count(DISTINCT domain), NULL
FROM e WHERE domain IS NOT NULL AND page_id IS NOT NULL
UNION ALL
SELECT 'pages_by_user', count(DISTINCT (user_id, page_id)), NULL
FROM e WHERE user_id IS NOT NULL AND page_id IS NOT NULL
UNION ALL
SELECT 'page_count_by_domain', count(DISTINCT domain), count(*)
FROM e WHERE domain IS NOT NULL AND page_id IS NOT NULL
UNION ALL
SELECT 'page_by_id', count(DISTINCT page_id), NULL
FROM e
UNION ALL
SELECT 'user_activity', count(DISTINCT (h, user_id, user_name)), count(*)
FROM e WHERE h IS NOT NULL AND user_id IS NOT NULL AND page_id IS NOT NULL
