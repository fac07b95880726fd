WITH earlier AS (
  SELECT hour_window_start, domain, CAST(arg_max(page_count, batch_id) AS BIGINT) AS pages
  FROM hourly_count_writes GROUP BY ALL
), added AS (
  SELECT date_trunc('hour', created_ts) AS hour_window_start, domain, count(*) AS pages
  FROM page_events WHERE domain IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
)
SELECT hour_window_start, domain, coalesce(earlier.pages, 0) AS stored_count,
       coalesce(added.pages, 0) AS added_count, stored_count + added_count AS page_count
FROM earlier FULL JOIN added USING (hour_window_start, domain)
