WITH creations AS (SELECT DISTINCT domain, page_title, page_id, created_ts FROM logged_events)
SELECT domain, page_title, a.page_id AS earlier_page_id, a.created_ts AS earlier_created,
       b.page_id AS later_page_id, b.created_ts AS later_created
FROM creations a JOIN creations b USING (domain, page_title)
WHERE a.page_id <> b.page_id AND b.created_ts > a.created_ts AND b.created_ts <= a.created_ts + INTERVAL 24 HOUR
