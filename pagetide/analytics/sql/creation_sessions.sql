WITH marked AS (
  SELECT *, created_ts > lag(created_ts) OVER (PARTITION BY user_id ORDER BY created_ts)
              + INTERVAL 30 MINUTE AS after_pause
  FROM page_events
  WHERE user_id IS NOT NULL AND created_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_ts) AS pauses FROM marked
)
SELECT user_id, min(created_ts) AS session_start, max(created_ts) AS session_end, count(*) AS page_count,
       count(DISTINCT domain) AS domain_count, count(*) FILTER (is_bot) AS bot_pages
FROM numbered
GROUP BY user_id, pauses
