SELECT log_name, log_partition, log_offset + 1 AS first_missing, lead(log_offset) OVER part - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_records, appended_at AS appended_before,
       lead(appended_at) OVER part AS appended_after
FROM (
  SELECT 'input_log' AS log_name, * FROM input_log
  UNION ALL BY NAME
  SELECT 'processed_log' AS log_name, * FROM processed_log
)
WINDOW part AS (PARTITION BY log_name, log_partition ORDER BY log_offset)
QUALIFY missing_records > 0
