SELECT log_partition, log_offset, appended_at, value, text, message, created_at,
       CASE
         WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
         THEN try_cast(created_at AS TIMESTAMPTZ)
       END AS created_time,
       message ->> '$.meta.domain' AS domain,
       message ->> '$.performer.user_id' AS user_id,
       message ->> '$.performer.user_text' AS user_name,
       CASE
         WHEN json_type(message, '$.performer.user_is_bot') = 'BOOLEAN'
         THEN (message ->> '$.performer.user_is_bot') = 'true'
       END AS is_bot,
       message ->> '$.page_title' AS page_title,
       message ->> '$.page_id' AS page_id
FROM (
  SELECT *, try(decode(value)) AS text, CASE WHEN json_valid(text) THEN text END AS message,
         message ->> '$.meta.dt' AS created_at
  FROM input_log
)
