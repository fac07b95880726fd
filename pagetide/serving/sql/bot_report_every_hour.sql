WITH ranged AS (
  SELECT domain, is_bot, date_trunc('hour', created_ts) + to_hours(unnest(range(1, 7))) AS range_end
  FROM page_events
  WHERE created_ts IS NOT NULL AND domain IN (SELECT domain FROM page_events WHERE page_id IS NOT NULL)
)
SELECT range_end, domain, count(*) FILTER (is_bot) AS created_by_bots, count(*) AS page_count,
       created_by_bots / page_count AS bot_share
FROM ranged
GROUP BY range_end, domain
HAVING created_by_bots > 0
