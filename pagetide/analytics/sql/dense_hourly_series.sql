WITH counts AS (
  SELECT domain, date_trunc('hour', created_ts) AS counted_hour, count(*) AS pages
  FROM page_events WHERE domain IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
), spine AS (
  SELECT domain, unnest(
           range(TIMESTAMPTZ '2023-12-19 00:00:00+00', TIMESTAMPTZ '2024-01-16 00:00:00+00', INTERVAL 1 HOUR)
         ) AS hour_start
  FROM (SELECT DISTINCT domain FROM counts)
), aged AS (
  SELECT domain, hour_start, pages, (epoch_ms(hour_start) - epoch_ms(counted_hour)) // 3600000 AS hours_ago
  FROM spine JOIN counts USING (domain)
)
SELECT domain, hour_start, CAST(sum(if(hours_ago = 0, pages, 0)) AS BIGINT) AS page_count,
       CAST(sum(if(hours_ago BETWEEN 0 AND 23, pages, 0)) AS BIGINT) AS trailing_24h,
       CAST(sum(if(hours_ago >= 0, pages, 0)) AS BIGINT) AS running_total
FROM aged
GROUP BY domain, hour_start
