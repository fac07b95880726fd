WITH creators AS (
  SELECT domain, user_id, last(user_name ORDER BY arrival_seq) AS user_name, count(*) AS pages_created,
         sum(count(*)) OVER (PARTITION BY domain) AS total
  FROM page_events
  WHERE domain IS NOT NULL AND user_id IS NOT NULL AND page_id IS NOT NULL
  GROUP BY domain, user_id
)
SELECT domain, CAST(row_number() OVER ranking AS INTEGER) AS place, user_id, user_name, pages_created,
       pages_created / total AS page_share, sum(pages_created) OVER ranking / total AS cumulative_share
FROM creators
WINDOW ranking AS (PARTITION BY domain ORDER BY pages_created DESC, user_id)
QUALIFY place <= 20
