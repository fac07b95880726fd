WITH members AS (
  SELECT [log_partition, log_offset] AS record, appended_at,
         unnest(json_keys(message)) AS name, unnest(json_extract(message, '$.*')) AS content
  FROM raw_messages
), fields AS (
  SELECT record, appended_at, name AS field_path, content FROM members
  UNION ALL
  SELECT record, appended_at, name || '.' || unnest(json_keys(content)), unnest(json_extract(content, '$.*')) FROM members
)
SELECT field_path,
       CASE
         WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN json_type(content) = 'VARCHAR' THEN 'string'
         ELSE coalesce(lower(json_type(content)), 'null')
       END AS json_type,
       count(DISTINCT record) AS record_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       field_path IN (
         'meta', 'meta.domain', 'meta.dt', 'performer', 'performer.user_id', 'performer.user_text',
         'performer.user_is_bot', 'page_title', 'page_id'
       ) AS declared
FROM fields
GROUP BY ALL
