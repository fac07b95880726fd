WITH e AS (SELECT *, date_trunc('hour', created_ts) AS hour_start FROM page_events), all_rows AS (
  SELECT 'pages_per_domain_by_hour' AS table_name, hour_start, domain, count(*) AS page_count
  FROM e WHERE hour_start IS NOT NULL AND domain IS NOT NULL GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'bot_pages_per_domain_summary' AS table_name, hour_start, domain, count(*) AS page_count
  FROM e WHERE hour_start IS NOT NULL AND domain IS NOT NULL AND is_bot GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'top_users_page_creation' AS table_name, hour_start, user_id, count(*) AS page_count,
         first(user_name ORDER BY arrival_seq) AS user_name
  FROM e WHERE hour_start IS NOT NULL AND domain IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'domains' AS table_name, domain, created_ts, page_id
  FROM e WHERE domain IS NOT NULL AND page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY arrival_seq) = 1
  UNION ALL BY NAME
  SELECT 'pages_by_user' AS table_name, user_id, page_id, page_title, domain, is_bot
  FROM e WHERE user_id IS NOT NULL AND page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY arrival_seq DESC) = 1
  UNION ALL BY NAME
  SELECT 'page_count_by_domain' AS table_name, domain, count(*) AS page_count
  FROM e WHERE domain IS NOT NULL AND page_id IS NOT NULL GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'page_by_id' AS table_name, page_id, domain, page_title
  FROM e WHERE page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY arrival_seq) = 1
  UNION ALL BY NAME
  SELECT 'user_activity' AS table_name, hour_start, user_id, user_name, count(*) AS page_count
  FROM e WHERE hour_start IS NOT NULL AND user_id IS NOT NULL AND page_id IS NOT NULL GROUP BY ALL
)
SELECT table_name, hour_start, domain, user_id, user_name, page_id, page_title, is_bot, created_ts, page_count
FROM all_rows
