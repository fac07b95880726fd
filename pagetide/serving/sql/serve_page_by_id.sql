SELECT request_id, path_key AS page_id, arrival_seq IS NOT NULL AS found, domain, page_title
FROM api_requests LEFT JOIN page_events e ON e.page_id = path_key
WHERE endpoint = 'page' AND path_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival_seq) = 1
