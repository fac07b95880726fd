WITH counted AS (
  SELECT user_id, min(created_ts) AS moment
  FROM page_events
  WHERE user_id IS NOT NULL AND domain IS NOT NULL AND page_id IS NOT NULL AND created_ts IS NOT NULL
    AND is_bot IS NOT TRUE
  GROUP BY user_id, domain, page_id
), loads AS (
  SELECT *, count(*) OVER (
           PARTITION BY user_id ORDER BY epoch_us(moment) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
         ) AS pages
  FROM counted
)
SELECT user_id, max(pages) AS peak_pages, first(moment ORDER BY pages DESC, moment) AS peak_start,
       count(*) AS unflagged_pages
FROM loads
GROUP BY user_id
HAVING peak_pages >= 10
