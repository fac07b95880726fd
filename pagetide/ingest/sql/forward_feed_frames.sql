SELECT frame_seq, outcome,
       CASE WHEN outcome = 'forwarded' THEN coalesce(message ->> '$.meta.id', 'no_id') END AS message_id,
       message
FROM routed_frames
