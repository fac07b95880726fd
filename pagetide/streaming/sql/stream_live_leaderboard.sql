SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS place, user_id,
       last(user_name ORDER BY arrival_seq) AS user_name, count(*) AS pages_created
FROM logged_events
WHERE user_id IS NOT NULL AND page_id IS NOT NULL
GROUP BY user_id
QUALIFY place <= 20
