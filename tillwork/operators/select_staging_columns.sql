SELECT * EXCLUDE (operating_system) FROM raw_events
