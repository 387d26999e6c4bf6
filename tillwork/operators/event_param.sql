SELECT event_date, event_timestamp, event_name, user_pseudo_id, session_id, session_engaged
FROM (${flat_events})
