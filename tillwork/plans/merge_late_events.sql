SELECT * FROM (${flat_events}) WHERE event_date IN (SELECT event_date FROM raw_events)
EXCEPT ALL
SELECT * EXCLUDE (ingested_at) FROM raw_events
