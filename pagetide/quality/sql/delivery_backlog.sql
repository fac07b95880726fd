WITH e AS (
  SELECT domain, created_ts + INTERVAL 90 DAY < arrived_at AS is_misdated, date_trunc('hour', arrived_at) AS came_in,
         CASE WHEN is_misdated THEN came_in ELSE date_trunc('hour', least(created_ts, arrived_at)) END AS made_in
  FROM page_events WHERE domain IS NOT NULL AND created_ts IS NOT NULL
)
SELECT domain, hour_start,
       count(*) FILTER (made_in = hour_start AND NOT is_misdated) AS created,
       count(*) FILTER (came_in = hour_start AND NOT is_misdated) AS arrived,
       count(*) FILTER (is_misdated) AS misdated, count(*) FILTER (came_in > hour_start) AS backlog
FROM (SELECT *, unnest(generate_series(made_in, came_in, INTERVAL 1 HOUR)) AS hour_start FROM e)
GROUP BY domain, hour_start
