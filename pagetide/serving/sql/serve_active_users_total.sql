WITH hourly AS (
  SELECT user_id, user_name, date_trunc('hour', created_ts) AS hour_start, count(*) AS pages
  FROM page_events
  WHERE user_id IS NOT NULL AND page_id IS NOT NULL
    AND created_ts >= TIMESTAMPTZ '2024-01-15 05:00:00+00' AND created_ts < TIMESTAMPTZ '2024-01-15 11:00:00+00'
  GROUP BY ALL
)
SELECT user_id AS id, first(user_name ORDER BY hour_start DESC, pages DESC, user_name NULLS LAST) AS name,
       CAST(sum(pages) AS BIGINT) AS page_count
FROM hourly
GROUP BY user_id
