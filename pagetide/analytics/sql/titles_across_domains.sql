WITH starts AS (
  SELECT page_title, domain, min(created_ts) AS started
  FROM page_events
  WHERE domain IS NOT NULL AND page_title IS NOT NULL AND created_ts IS NOT NULL
  GROUP BY ALL
)
SELECT page_title, count(*) AS domain_count, list(domain ORDER BY started, domain) AS domains,
       min(started) AS first_created, (epoch_us(max(started)) - epoch_us(min(started))) / 1e6 AS spread_seconds
FROM starts
GROUP BY page_title
HAVING domain_count >= 2
