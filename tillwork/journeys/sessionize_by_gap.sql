WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
    FROM (${kpi_events})
    WHERE order_key IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000000)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_no
    FROM paused
)
SELECT user_pseudo_id, visit_no, min(event_timestamp) AS start_micros,
       max(event_timestamp) AS end_micros, count(*) AS event_count,
       count(DISTINCT session_id) AS tracked_sessions, sum(paid) AS revenue
FROM numbered
GROUP BY ALL
