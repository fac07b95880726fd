WITH creators AS (
  SELECT domain, user_id, count(*) OVER (PARTITION BY domain) AS size
  FROM page_events
  WHERE domain IS NOT NULL AND user_id IS NOT NULL
  GROUP BY domain, user_id
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_creators, a.size AS creators_a,
       b.size AS creators_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM creators a JOIN creators b USING (user_id)
WHERE a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size
