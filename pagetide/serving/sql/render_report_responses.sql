WITH wanted AS (
  SELECT endpoint, date_trunc('hour', requested_at) - INTERVAL 1 HOUR AS range_end,
         count(DISTINCT request_id) AS requests
  FROM api_requests
  WHERE endpoint IN ('pages-by-hour', 'bot-pages-by-domain', 'top-users', 'domains')
  GROUP BY ALL
), hours AS (
  SELECT DISTINCT range_end, unnest(range(range_end - INTERVAL 6 HOUR, range_end, INTERVAL 1 HOUR)) AS h FROM wanted
), e AS (
  SELECT * FROM hours JOIN page_events ON date_trunc('hour', created_ts) = h
), hourly AS (
  SELECT range_end, h, strftime(h, '%H:%M') AS time_start, strftime(h + INTERVAL 1 HOUR, '%H:%M') AS time_end,
         coalesce(list(map([coalesce(domain, '')], [pages]) ORDER BY domain) FILTER (domain IS NOT NULL), []) AS statistics
  FROM hours LEFT JOIN (SELECT range_end, h, domain, count(*) AS pages FROM e GROUP BY ALL) USING (range_end, h)
  GROUP BY range_end, h
), bots AS (
  SELECT range_end, domain, count(*) AS created_by_bots
  FROM e WHERE is_bot AND domain IN (SELECT domain FROM page_events WHERE page_id IS NOT NULL)
  GROUP BY ALL
), users AS (
  SELECT range_end, user_id, first(user_name ORDER BY h DESC, arrival_seq) AS user_name, count(*) AS pages_created,
         row_number() OVER (PARTITION BY range_end ORDER BY count(*) DESC, min(h), user_id) AS place
  FROM e WHERE domain IS NOT NULL AND user_id IS NOT NULL
  GROUP BY range_end, user_id
), labelled AS (
  SELECT *, strftime(range_end - INTERVAL 6 HOUR, '%H:%M') AS time_start, strftime(range_end, '%H:%M') AS time_end
  FROM wanted
)
SELECT endpoint, range_end, requests, CAST(CASE endpoint
  WHEN 'pages-by-hour' THEN to_json((
    SELECT list(struct_pack(time_start, time_end, statistics) ORDER BY h) FROM hourly WHERE range_end = w.range_end
  ))
  WHEN 'bot-pages-by-domain' THEN to_json(struct_pack(time_start, time_end, statistics := coalesce((
    SELECT list(struct_pack(domain, created_by_bots) ORDER BY domain) FROM bots WHERE range_end = w.range_end
  ), [])))
  WHEN 'top-users' THEN to_json(coalesce((
    SELECT list(struct_pack(user_id, user_name, pages_created, time_start, time_end) ORDER BY place)
    FROM users WHERE range_end = w.range_end AND place <= 20
  ), []))
  ELSE to_json(struct_pack(domains := coalesce((
    SELECT list(DISTINCT domain ORDER BY domain) FROM page_events WHERE domain IS NOT NULL AND page_id IS NOT NULL
  ), [])))
END AS VARCHAR) AS body
FROM labelled w
