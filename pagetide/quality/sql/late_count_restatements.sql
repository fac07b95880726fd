SELECT hour_start, domain, count(*) FILTER (arrived_at < hour_start + INTERVAL 2 HOUR) AS first_reported,
       count(*) AS final_count, count(*) FILTER (arrived_at >= hour_start + INTERVAL 8 HOUR) AS never_reported,
       max(arrived_at) AS settled_at
FROM (SELECT *, date_trunc('hour', created_ts) AS hour_start FROM page_events WHERE domain IS NOT NULL)
GROUP BY hour_start, domain
HAVING settled_at >= hour_start + INTERVAL 2 HOUR
