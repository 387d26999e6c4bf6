SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       user_pseudo_id || '_' || session_id AS session_key
FROM raw_events
