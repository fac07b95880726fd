WITH latest AS (
  SELECT * FROM page_events WHERE user_id IS NOT NULL AND page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY arrival_seq DESC) = 1
)
SELECT user_id, page_id, e.page_title, e.domain, e.is_bot,
       CASE
         WHEN s.user_id IS NULL THEN 'inserted'
         WHEN e.page_title IS DISTINCT FROM s.page_title OR e.domain IS DISTINCT FROM s.domain
           OR e.is_bot IS DISTINCT FROM s.is_bot THEN 'updated'
         ELSE 'unchanged'
       END AS outcome
FROM latest e LEFT JOIN stored_user_pages s USING (user_id, page_id)
UNION ALL
SELECT user_id, page_id, page_title, domain, is_bot, 'unchanged'
FROM stored_user_pages ANTI JOIN latest USING (user_id, page_id)
