SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       user_pseudo_id || '_' || event_timestamp AS order_key
FROM raw_events
