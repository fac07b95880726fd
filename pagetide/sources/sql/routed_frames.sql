SELECT frame_seq, message,
       CASE
         WHEN event IS DISTINCT FROM 'message' THEN 'other_event'
         WHEN data IS NULL OR regexp_full_match(data, '[\t-\r\x{85}\p{Z}]*') THEN 'blank'
         WHEN message IS NULL THEN 'bad_json'
         ELSE 'forwarded'
       END AS outcome,
       message ->> '$.meta.domain' AS domain,
       CASE
         WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
         THEN try_cast(created_at AS TIMESTAMPTZ)
       END AS created_ts
FROM (
  SELECT *, CASE WHEN event = 'message' AND json_valid(data) THEN data END AS message,
         message ->> '$.meta.dt' AS created_at
  FROM feed_frames
)
