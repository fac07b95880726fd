WITH ranged AS (
  SELECT *, date_trunc('hour', created_ts) AS hour_start, hour_start + to_hours(unnest(range(1, 7))) AS range_end
  FROM page_events
  WHERE domain IS NOT NULL AND user_id IS NOT NULL AND created_ts IS NOT NULL
)
SELECT range_end,
       CAST(row_number() OVER (
         PARTITION BY range_end ORDER BY count(*) DESC, min(hour_start), user_id
       ) AS INTEGER) AS place,
       user_id, first(user_name ORDER BY hour_start DESC, arrival_seq) AS user_name, count(*) AS pages_created
FROM ranged
GROUP BY range_end, user_id
QUALIFY place <= 20
