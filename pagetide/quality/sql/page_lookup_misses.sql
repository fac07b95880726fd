WITH lookups AS (
  SELECT request_id, requested_at, (epoch_us(min(arrived_at)) - epoch_us(requested_at)) / 1e6 AS wait
  FROM api_requests LEFT JOIN page_events ON page_id = path_key
  WHERE endpoint = 'page' AND path_key IS NOT NULL
  GROUP BY request_id, requested_at
)
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (wait <= 0) AS found, count(*) FILTER (wait > 0) AS too_early,
       count(*) FILTER (wait IS NULL) AS unknown, max(wait) FILTER (wait > 0) AS longest_wait_seconds
FROM lookups
GROUP BY ALL
