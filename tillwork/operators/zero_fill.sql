SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       coalesce(COLUMNS('_(revenue|value)$'), 0)
FROM raw_events
