SELECT arrival_seq,
       '{' || concat_ws(
         ',',
         '"domain":' || to_json(domain),
         '"created_at":' || strftime(created_ts, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
         '"created_ts":' || strftime(created_ts, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
         '"user_id":' || to_json(user_id),
         '"user_name":' || to_json(user_name),
         '"is_bot":' || to_json(is_bot),
         '"page_title":' || to_json(page_title),
         '"page_id":' || to_json(page_id),
         '"created_hour":' || strftime(created_ts, '"%Y-%m-%dT%H:00:00.000Z"')
       ) || '}' AS value
FROM page_events
