WITH ids AS (
  SELECT page_id, count(DISTINCT domain) AS domain_count, first(domain ORDER BY arrival_seq) AS served_domain
  FROM page_events GROUP BY page_id
)
SELECT page_id, domain, page_title, domain_count, domain IS NOT DISTINCT FROM served_domain AS served
FROM page_events JOIN ids USING (page_id)
WHERE domain IS NOT NULL AND domain_count >= 2
QUALIFY row_number() OVER (PARTITION BY page_id, domain ORDER BY arrival_seq) = 1
