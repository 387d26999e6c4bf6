SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       generate_subscripts(items, 1) AS line_no, unnest(items, recursive := true)
FROM shop_events
