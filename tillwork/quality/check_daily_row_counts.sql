WITH days AS (
    SELECT event_date, count(e.event_date) AS row_count,
           count(*) FILTER (event_name = 'purchase') AS purchase_rows,
           count(*) FILTER (event_name = 'session_start') AS start_rows
    FROM (${loaded_calendar}) LEFT JOIN (${stage_events}) e USING (event_date)
    GROUP BY event_date
),
compared AS (
    SELECT *, (SELECT avg(b.row_count) FROM days b
               WHERE b.row_count > 0 AND d.event_date - b.event_date BETWEEN 1 AND 7) AS baseline
    FROM days d
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < baseline / 2 THEN 'low'
               WHEN row_count / 1.5 > baseline THEN 'high' ELSE 'ok' END AS status
FROM compared
