WITH trailed AS (
  SELECT CAST(arrived_at AS DATE) AS arrival_day, created_ts, max(created_ts) OVER (ORDER BY arrival_seq) AS newest
  FROM page_events
  WHERE created_ts <= arrived_at + INTERVAL 5 MINUTE
)
SELECT arrival_day, allowance_minutes, count(*) AS event_count,
       count(*) FILTER (newest > created_ts + to_minutes(allowance_minutes)) AS late_events,
       late_events / event_count AS late_share
FROM (SELECT *, unnest([1, 10, 60, 120, 360, 1440, 10080]) AS allowance_minutes FROM trailed)
GROUP BY arrival_day, allowance_minutes
