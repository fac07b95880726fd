WITH named AS (
  SELECT *, upper(user_name) AS name,
         regexp_extract_all(split_part(name, '::', 1), '[^:]+') AS head,
         regexp_extract_all(split_part(name, '::', 2), '[^:]+') AS tail,
         regexp_full_match(name, '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)') AS is_v4,
         regexp_full_match(name, '[0-9A-F]{1,4}(:[0-9A-F]{1,4}){7}') OR len(head || tail) < 8 AND
           regexp_full_match(name, '([0-9A-F]{1,4}(:[0-9A-F]{1,4})*)?::([0-9A-F]{1,4}(:[0-9A-F]{1,4})*)?') AS is_v6
  FROM page_events WHERE user_id IS NULL
), grouped AS (
  SELECT *, list_transform(
           head || list_transform(range(8 - len(head || tail)), lambda n: '0') || tail,
           lambda part: coalesce(nullif(ltrim(part, '0'), ''), '0')
         ) AS parts
  FROM named
)
SELECT CASE
         WHEN is_v4 THEN array_to_string(string_split(name, '.')[1:3], '.') || '.0/24'
         WHEN is_v6 THEN array_to_string(parts[1:4], ':') || '::/64'
       END AS network,
       count(*) AS page_count, count(DISTINCT parts) FILTER (is_v4 OR is_v6) AS address_count,
       count(DISTINCT domain) AS domain_count, min(created_ts) AS first_created, max(created_ts) AS last_created
FROM grouped
GROUP BY network
