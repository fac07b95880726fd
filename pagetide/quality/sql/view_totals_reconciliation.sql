WITH marked AS (
  SELECT *, arrival_seq = min(arrival_seq) OVER (PARTITION BY page_id) AS is_first,
         arrival_seq = max(arrival_seq) OVER (PARTITION BY user_id, page_id) AS is_last
  FROM page_events
)
SELECT domain, count(created_ts) AS hourly_total, count(page_id) AS all_time_total,
       count(page_id) FILTER (created_ts IS NULL) AS without_time,
       count(created_ts) FILTER (page_id IS NULL) AS without_page,
       count(page_id) FILTER (is_first) AS directory_pages,
       count(page_id) FILTER (is_last AND user_id IS NOT NULL) AS user_pages
FROM marked
WHERE domain IS NOT NULL
GROUP BY domain
