SELECT CAST(grouping(event_day, domain, creator_kind) AS INTEGER) AS summed_over, event_day, domain, creator_kind,
       count(*) AS page_count, count(DISTINCT user_id) AS creators
FROM (
  SELECT CAST(created_ts AS DATE) AS event_day, domain, user_id,
         CASE WHEN is_bot THEN 'bot' WHEN user_id IS NULL THEN 'anonymous' ELSE 'registered' END AS creator_kind
  FROM page_events
  WHERE domain IS NOT NULL AND created_ts IS NOT NULL
)
GROUP BY CUBE (event_day, domain, creator_kind)
HAVING page_count > 0
