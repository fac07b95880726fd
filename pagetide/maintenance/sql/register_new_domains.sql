WITH heard AS (
  SELECT domain, first(created_ts ORDER BY arrival_seq) AS created_at,
         first(page_id ORDER BY arrival_seq) AS page_id, max(arrived_at) AS last_arrived_at
  FROM page_events
  WHERE domain IS NOT NULL AND page_id IS NOT NULL
  GROUP BY domain
)
SELECT domain, s.created_at, s.page_id, if(last_arrived_at IS NULL, 'silent', 'active') AS status, last_arrived_at
FROM stored_domains s LEFT JOIN heard USING (domain)
UNION ALL
SELECT domain, created_at, page_id, 'new', last_arrived_at FROM heard ANTI JOIN stored_domains USING (domain)
