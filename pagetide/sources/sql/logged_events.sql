SELECT log_partition, log_offset, appended_at,
       row_number() OVER (ORDER BY appended_at, log_partition, log_offset) AS arrival_seq,
       CASE
         WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
         THEN try_cast(created_at AS TIMESTAMPTZ)
       END AS created_ts,
       message ->> '$.domain' AS domain,
       message ->> '$.user_id' AS user_id,
       message ->> '$.user_name' AS user_name,
       CASE WHEN json_type(message, '$.is_bot') = 'BOOLEAN' THEN (message ->> '$.is_bot') = 'true' END AS is_bot,
       message ->> '$.page_id' AS page_id,
       message ->> '$.page_title' AS page_title
FROM (
  SELECT *, try(decode(value)) AS text, CASE WHEN json_valid(text) THEN text END AS message,
         message ->> '$.created_at' AS created_at
  FROM processed_log
)
