SELECT * FROM (${stage_events}) WHERE event_name IN ('purchase', 'session_start')
