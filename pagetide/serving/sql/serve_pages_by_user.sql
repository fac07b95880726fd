WITH wanted AS (
  SELECT DISTINCT path_key AS user_id FROM api_requests WHERE endpoint = 'pages-by-user' AND path_key IS NOT NULL
), kept AS (
  SELECT * FROM page_events WHERE page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY arrival_seq DESC) = 1
)
SELECT user_id, page_id, page_title, domain, is_bot FROM wanted LEFT JOIN kept USING (user_id)
