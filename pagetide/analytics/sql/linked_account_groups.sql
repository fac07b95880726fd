WITH RECURSIVE holders AS (
  SELECT DISTINCT user_id, user_name FROM page_events WHERE user_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_id AS reached, b.user_id AS onward
  FROM holders a JOIN holders b USING (user_name) WHERE user_name <> ''
), reach(user_id, reached) AS (
  SELECT user_id, user_id FROM holders
  UNION
  SELECT user_id, onward FROM reach JOIN links USING (reached)
), members AS (
  SELECT user_id, min(reached) AS group_id FROM reach GROUP BY user_id
), totals AS (
  SELECT group_id, count(DISTINCT user_id) AS group_size, count(*) AS group_pages
  FROM members JOIN page_events USING (user_id) GROUP BY group_id
)
SELECT user_id, group_id, group_size, group_pages FROM members JOIN totals USING (group_id)
