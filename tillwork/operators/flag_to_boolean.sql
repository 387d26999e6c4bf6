SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       session_engaged IS NOT DISTINCT FROM '1' AS session_engaged
FROM raw_events
