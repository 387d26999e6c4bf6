WITH days AS (
    SELECT event_date, min(ingested_at) AS first_loaded_at,
           epoch_us(min(ingested_at)) - epoch_us(event_date + INTERVAL 32 HOUR) AS overdue
    FROM (${loaded_calendar}) LEFT JOIN (${stage_events}) USING (event_date)
    GROUP BY event_date
)
SELECT event_date, first_loaded_at,
       CASE WHEN overdue IS NULL THEN 'missing' WHEN overdue < -7200000000 THEN 'early'
            WHEN overdue > 0 THEN 'late' ELSE 'on_time' END AS status,
       if(overdue < 0, 0, overdue // 1000000) AS seconds_late
FROM days
