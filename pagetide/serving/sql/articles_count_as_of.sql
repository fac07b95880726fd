SELECT request_id, path_key AS domain, requested_at, count(page_id) AS article_count,
       max(arrived_at) AS last_arrived_at
FROM (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'articles-count' AND path_key IS NOT NULL)
LEFT JOIN page_events e ON e.domain = path_key AND page_id IS NOT NULL AND arrived_at <= requested_at
GROUP BY ALL
