WITH unmet AS (
  SELECT if(domain IS NULL, 'no_domain', NULL) AS d, if(created_ts IS NULL, 'no_time', NULL) AS t,
         if(user_id IS NULL, 'no_user', NULL) AS u, if(page_id IS NULL, 'no_page', NULL) AS p,
         if(is_bot, NULL, 'no_bot') AS b
  FROM page_events
), outcomes(table_name, outcome) AS (
  SELECT 'pages_per_domain_by_hour', coalesce(d, t, 'taken') FROM unmet
  UNION ALL SELECT 'bot_pages_per_domain_summary', coalesce(d, t, b, 'taken') FROM unmet
  UNION ALL SELECT 'top_users_page_creation', coalesce(d, t, u, 'taken') FROM unmet
  UNION ALL SELECT 'domains', coalesce(d, p, 'taken') FROM unmet
  UNION ALL SELECT 'pages_by_user', coalesce(u, p, 'taken') FROM unmet
  UNION ALL SELECT 'page_count_by_domain', coalesce(d, p, 'taken') FROM unmet
  UNION ALL SELECT 'page_by_id', coalesce(p, 'taken') FROM unmet
  UNION ALL SELECT 'user_activity', coalesce(u, p, t, 'taken') FROM unmet
)
SELECT table_name, outcome, count(*) AS event_count FROM outcomes GROUP BY ALL
