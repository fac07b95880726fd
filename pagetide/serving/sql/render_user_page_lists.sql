WITH pages AS (
  SELECT * FROM page_events
  WHERE user_id IS NOT NULL AND page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY arrival_seq DESC) = 1
), parts AS (
  SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY page_id) - 1) // 100 + 1 AS part FROM pages
)
SELECT user_id, part, count(*) AS page_count,
       CAST(to_json(struct_pack(
         user_id, pages := list(struct_pack(page_id, page_title, domain, is_bot) ORDER BY page_id)
       )) AS VARCHAR) AS body
FROM parts
GROUP BY user_id, part
