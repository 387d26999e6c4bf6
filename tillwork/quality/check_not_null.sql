SELECT event_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value IN ('', '(not set)')) AS placeholder_count, null_count = 0 AS passed
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    event_timestamp, user_pseudo_id, session_id, session_engaged, traffic_source, traffic_medium,
    transaction_id, purchase_revenue, device_category, country))
GROUP BY event_name, column_name
