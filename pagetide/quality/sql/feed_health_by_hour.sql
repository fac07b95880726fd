SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS frames,
       count(*) FILTER (outcome = 'forwarded') AS forwarded, count(*) FILTER (outcome = 'other_event') AS other_event,
       count(*) FILTER (outcome = 'blank') AS blank, count(*) FILTER (outcome = 'bad_json') AS bad_json,
       CAST(coalesce(sum(strlen(data)) FILTER (outcome = 'forwarded'), 0) AS BIGINT) AS forwarded_bytes
FROM routed_frames JOIN feed_frames USING (frame_seq)
GROUP BY ALL
