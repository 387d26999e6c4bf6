SELECT event_date, count(*) AS row_count FROM raw_events GROUP BY ALL
