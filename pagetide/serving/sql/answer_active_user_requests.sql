WITH asked AS (
  SELECT lookback_hours,
         CASE
           WHEN coalesce(now_text, '') = '' THEN requested_at
           WHEN regexp_full_match(now_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
           THEN try_cast(now_text AS TIMESTAMPTZ)
         END AS moment
  FROM api_requests
  WHERE endpoint = 'active-users' AND lookback_hours IS NOT NULL AND moment IS NOT NULL
), ranges AS (
  SELECT DISTINCT date_trunc('hour', moment) - INTERVAL 1 HOUR AS range_end, lookback_hours FROM asked
), activity AS (
  SELECT date_trunc('hour', created_ts) AS hour_start, user_id AS id, user_name AS name, count(*) AS page_count
  FROM logged_events
  WHERE user_id IS NOT NULL AND page_id IS NOT NULL
  GROUP BY ALL
), entries AS (
  SELECT *, row_number() OVER (PARTITION BY range_end, lookback_hours ORDER BY hour_start, id, name NULLS LAST) AS n
  FROM ranges LEFT JOIN activity
    ON hour_start < range_end AND epoch(hour_start) >= epoch(range_end) - 3600 * CAST(lookback_hours AS BIGINT)
)
SELECT range_end, lookback_hours, (n - 1) // 100 + 1 AS part_number,
       CAST(to_json(coalesce(list(struct_pack(id, name, page_count) ORDER BY n) FILTER (id IS NOT NULL), [])) AS VARCHAR)
         AS response
FROM entries
GROUP BY ALL
