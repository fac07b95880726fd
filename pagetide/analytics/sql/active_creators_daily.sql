WITH visits AS (
  SELECT DISTINCT domain, user_id, CAST(created_ts AS DATE) AS visit_day,
         CAST(min(created_ts) OVER (PARTITION BY domain, user_id) AS DATE) AS first_day
  FROM page_events
  WHERE domain IS NOT NULL AND user_id IS NOT NULL AND created_ts IS NOT NULL
)
SELECT domain, event_day, count(DISTINCT user_id) FILTER (visit_day = event_day) AS daily_creators,
       count(DISTINCT user_id) AS weekly_creators,
       count(DISTINCT user_id) FILTER (first_day = event_day) AS new_creators
FROM (SELECT DISTINCT domain, visit_day AS event_day FROM visits) JOIN visits USING (domain)
WHERE visit_day BETWEEN event_day - 6 AND event_day
GROUP BY domain, event_day
