SELECT event_date FROM (${requested_days}) EXCEPT SELECT event_date FROM raw_events
