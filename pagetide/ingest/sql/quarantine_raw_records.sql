SELECT log_partition, log_offset,
       CASE
         WHEN value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
         WHEN message IS NULL THEN 'bad_json'
         WHEN json_type(message) <> 'OBJECT' THEN 'not_object'
         WHEN domain IS NULL THEN 'no_domain'
         WHEN created_at IS NULL THEN 'no_time'
         WHEN created_time IS NULL THEN 'bad_time'
         WHEN page_id IS NULL THEN 'no_page_id'
       END AS reason,
       octet_length(value) AS value_bytes
FROM raw_messages
WHERE reason IS NOT NULL
