SELECT CAST(row_number() OVER (
         ORDER BY count(*) DESC, min(date_trunc('hour', created_ts)), user_id
       ) AS INTEGER) AS place,
       user_id, first(user_name ORDER BY date_trunc('hour', created_ts) DESC, arrival_seq) AS user_name,
       count(*) AS pages_created, '05:00' AS time_start, '11:00' AS time_end
FROM page_events
WHERE domain IS NOT NULL AND user_id IS NOT NULL
  AND created_ts >= TIMESTAMPTZ '2024-01-15 05:00:00+00' AND created_ts < TIMESTAMPTZ '2024-01-15 11:00:00+00'
GROUP BY user_id
QUALIFY place <= 20
