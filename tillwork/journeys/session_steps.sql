SELECT user_pseudo_id || '_' || session_id AS session, event_date, event_name,
       event_timestamp AS moment
FROM (${stage_events})
WHERE session IS NOT NULL AND moment IS NOT NULL
