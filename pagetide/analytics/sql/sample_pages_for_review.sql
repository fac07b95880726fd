WITH firsts AS (
  SELECT *, is_bot IS TRUE AS by_bot
  FROM page_events
  WHERE domain IS NOT NULL AND page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY arrival_seq) = 1
)
SELECT domain, by_bot,
       CAST(row_number() OVER (PARTITION BY domain, by_bot ORDER BY sha256(domain || '|' || page_id)) AS INTEGER) AS slot,
       page_id, page_title, user_id, count(*) OVER (PARTITION BY domain, by_bot) AS stratum_pages
FROM firsts
QUALIFY slot <= 10
