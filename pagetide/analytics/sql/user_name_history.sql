WITH marked AS (
  SELECT *, user_name IS DISTINCT FROM
              lag(user_name) OVER (PARTITION BY user_id ORDER BY created_ts, arrival_seq) AS is_rename
  FROM page_events
  WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND created_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (is_rename) OVER (PARTITION BY user_id ORDER BY created_ts, arrival_seq) AS name_version
  FROM marked
)
SELECT user_id, name_version, user_name, min(created_ts) AS valid_from,
       lead(min(created_ts)) OVER (PARTITION BY user_id ORDER BY name_version) AS valid_to, count(*) AS event_count
FROM numbered
GROUP BY user_id, name_version, user_name
