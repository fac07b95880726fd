WITH asked AS (
  SELECT lookback_hours,
         CASE
           WHEN coalesce(now_text, '') = '' THEN requested_at
           WHEN regexp_full_match(now_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
           THEN try_cast(now_text AS TIMESTAMPTZ)
         END AS moment
  FROM api_requests
  WHERE endpoint = 'active-users' AND lookback_hours > 0
), ranges AS (
  SELECT DISTINCT date_trunc('hour', moment) - INTERVAL 1 HOUR AS range_end, lookback_hours FROM asked
)
SELECT range_end, lookback_hours, date_trunc('hour', created_ts) AS hour_start, user_id AS id, user_name AS name,
       count(*) AS page_count
FROM ranges JOIN page_events
  ON created_ts < range_end AND epoch(created_ts) >= epoch(range_end) - 3600 * CAST(lookback_hours AS BIGINT)
WHERE user_id IS NOT NULL AND page_id IS NOT NULL
GROUP BY ALL
