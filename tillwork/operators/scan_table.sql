SELECT * FROM raw_events
