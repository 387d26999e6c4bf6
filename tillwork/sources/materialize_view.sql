SELECT event_name, count(*) AS row_count, count(*) FILTER (session_engaged = '1') AS engaged_rows
FROM raw_events
GROUP BY ALL
