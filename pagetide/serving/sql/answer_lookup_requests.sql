WITH events AS (
  FROM (SELECT *, 0 AS stage FROM page_events UNION ALL BY NAME SELECT *, 1 AS stage FROM logged_events)
  WHERE page_id IS NOT NULL
), asked AS (
  SELECT DISTINCT endpoint, path_key FROM api_requests WHERE path_key IS NOT NULL
), pages AS (
  FROM events QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY stage, arrival_seq) = 1
), user_pages AS (
  SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY page_id) - 1) // 100 + 1 AS part
  FROM (FROM events QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY stage DESC, arrival_seq DESC) = 1)
)
SELECT endpoint, path_key, CAST(1 AS BIGINT) AS part_number,
       CASE
         WHEN page_id IS NULL THEN '{"error":"Page not found"}'
         ELSE CAST(to_json(struct_pack(page_id, domain, page_title)) AS VARCHAR)
       END AS response
FROM asked LEFT JOIN pages ON page_id = path_key
WHERE endpoint = 'page'
UNION ALL
SELECT endpoint, path_key, 1, CAST(to_json({domain: path_key, article_count: count(page_id)}) AS VARCHAR)
FROM asked LEFT JOIN events ON domain = path_key
WHERE endpoint = 'articles-count'
GROUP BY endpoint, path_key
UNION ALL
SELECT endpoint, path_key, coalesce(part, 1),
       CAST(to_json({user_id: path_key, pages: coalesce(
         list(struct_pack(page_id, page_title, domain, is_bot) ORDER BY page_id) FILTER (page_id IS NOT NULL), []
       )}) AS VARCHAR)
FROM asked LEFT JOIN user_pages ON user_id = path_key
WHERE endpoint = 'pages-by-user'
GROUP BY endpoint, path_key, part
