WITH e AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, domain) AS domain_pages,
         epoch_us(created_ts) - lag(epoch_us(created_ts)) OVER (PARTITION BY user_id ORDER BY created_ts) AS gap
  FROM page_events
  WHERE user_id IS NOT NULL
)
SELECT user_id, any_value(user_name ORDER BY arrival_seq DESC) AS user_name, count(*) AS page_count,
       count(*) FILTER (is_bot) AS bot_pages, count(DISTINCT domain) AS domain_count,
       any_value(domain ORDER BY domain_pages DESC, domain) AS main_domain,
       min(created_ts) AS first_created, max(created_ts) AS last_created,
       count(DISTINCT CAST(created_ts AS DATE)) AS active_days, median(gap) / 1e6 AS median_gap_seconds
FROM e
GROUP BY user_id
