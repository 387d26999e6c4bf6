SELECT count(*) AS row_count, count(*) > 0 AS passed FROM raw_events
