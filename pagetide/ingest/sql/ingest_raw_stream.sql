SELECT log_partition, log_offset, domain, created_at, created_at AS created_ts, user_id, user_name, is_bot,
       page_title, page_id, date_trunc('hour', created_time) AS created_hour
FROM raw_messages
