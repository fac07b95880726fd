WITH accounts AS (
  SELECT user_id, count(*) FILTER (is_bot) AS flagged_pages, count(*) FILTER (is_bot IS NOT TRUE) AS unflagged_pages,
         count(DISTINCT domain) AS domains, count(DISTINCT domain) FILTER (is_bot) AS with_flag,
         count(DISTINCT domain) FILTER (is_bot IS NOT TRUE) AS without_flag
  FROM page_events WHERE user_id IS NOT NULL AND domain IS NOT NULL
  GROUP BY user_id
)
SELECT user_id, flagged_pages, unflagged_pages, domains - without_flag AS flagged_domains,
       domains - with_flag AS unflagged_domains, with_flag + without_flag - domains AS mixed_domains
FROM accounts
WHERE flagged_pages > 0 AND unflagged_pages > 0
