WITH events AS (${stage_events}),
missing AS (
    SELECT unnest(generate_series(min(event_date), DATE '2021-01-31', INTERVAL 1 DAY))::DATE AS day
    FROM events
    EXCEPT SELECT event_date FROM events
)
SELECT min(day) AS gap_start, max(day) AS gap_end, count(*) AS day_count
FROM (SELECT day, day - row_number() OVER (ORDER BY day)::INT AS run FROM missing)
GROUP BY run
