SELECT * EXCLUDE (session_id, session_engaged) FROM (${flat_events})
