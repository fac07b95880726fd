WITH e AS (
  SELECT *, date_trunc('hour', created_ts) AS hour_start FROM page_events
  WHERE domain IS NOT NULL AND created_ts IS NOT NULL
), hourly AS (
  SELECT domain, hour_start, count(*) AS page_count, count(*) FILTER (is_bot) AS bot_pages FROM e GROUP BY ALL
), leaders AS (
  SELECT domain, hour_start, user_id AS top_user_id FROM e WHERE user_id IS NOT NULL
  GROUP BY domain, hour_start, user_id
  QUALIFY row_number() OVER (PARTITION BY domain, hour_start ORDER BY count(*) DESC, user_id) = 1
), compared AS (
  SELECT *, (
           SELECT coalesce(sum(b.page_count), 0) FROM hourly b
           WHERE b.domain = h.domain AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
         ) AS day_before
  FROM hourly h
  WHERE page_count >= 10
)
SELECT domain, hour_start, page_count, day_before / 24 AS baseline, bot_pages, top_user_id
FROM compared LEFT JOIN leaders USING (domain, hour_start)
WHERE 24 * page_count > 5 * day_before
