SELECT user_pseudo_id, session_id, coalesce(min(traffic_medium), '?') AS medium
FROM raw_events WHERE event_name = 'session_start' GROUP BY 1, 2
