SELECT hour_window_start, domain, CAST(arg_max(page_count, batch_id) AS BIGINT) AS page_count,
       max(batch_id) AS batch_id, count(DISTINCT batch_id) AS versions
FROM hourly_count_writes
GROUP BY hour_window_start, domain
