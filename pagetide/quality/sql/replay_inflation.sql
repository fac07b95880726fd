WITH marked AS (
  SELECT domain, CAST(arrived_at AS DATE) AS arrival_day, row_number() OVER page = 1 AS is_first,
         content = first(content) OVER page AS is_same
  FROM (SELECT *, json_array(epoch_us(created_ts), user_id, user_name, is_bot, page_title) AS content FROM page_events)
  WHERE domain IS NOT NULL AND page_id IS NOT NULL
  WINDOW page AS (PARTITION BY domain, page_id ORDER BY arrival_seq)
)
SELECT domain, arrival_day, count(*) AS deliveries, count(*) FILTER (is_first) AS first_deliveries,
       count(*) FILTER (is_same AND NOT is_first) AS same_repeats, count(*) FILTER (NOT is_same) AS changed_repeats,
       (same_repeats + changed_repeats) / deliveries AS repeat_share
FROM marked
GROUP BY domain, arrival_day
