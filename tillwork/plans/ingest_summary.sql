SELECT (SELECT count(*) FROM (${missing_dates})) AS days_to_ingest, count(*) AS days_to_skip
FROM (${requested_days})
WHERE event_date IN (SELECT event_date FROM raw_events)
