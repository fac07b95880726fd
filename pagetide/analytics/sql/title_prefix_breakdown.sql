WITH firsts AS (
  SELECT domain, is_bot, regexp_extract(page_title, '^([^:]*):', 1) AS title_prefix
  FROM page_events
  WHERE domain IS NOT NULL AND page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY arrival_seq) = 1
)
SELECT domain, title_prefix, count(*) AS page_count, count(*) FILTER (is_bot) AS bot_pages,
       count(*) / sum(count(*)) OVER (PARTITION BY domain) AS domain_share
FROM firsts
GROUP BY domain, title_prefix
