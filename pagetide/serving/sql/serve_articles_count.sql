SELECT DISTINCT request_id, path_key AS domain,
       (SELECT count(page_id) FROM page_events e WHERE e.domain = path_key) AS article_count
FROM api_requests
WHERE endpoint = 'articles-count' AND path_key IS NOT NULL
