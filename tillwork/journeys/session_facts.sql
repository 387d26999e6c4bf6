SELECT user_pseudo_id, session_id, min(event_date) AS session_date, count(*) AS event_count,
       count(*) FILTER (event_name = 'page_view') AS page_views,
       max(event_timestamp) - min(event_timestamp) AS duration_micros,
       count(*) FILTER (is_start) > 0 AS has_start, bool_or(session_engaged) AS engaged,
       count(DISTINCT order_id) AS order_count, sum(paid) AS revenue,
       first(traffic_medium ORDER BY event_timestamp, traffic_medium)
           FILTER (traffic_medium IS NOT NULL AND event_timestamp IS NOT NULL) AS traffic_medium
FROM (${kpi_events})
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_pseudo_id, session_id
