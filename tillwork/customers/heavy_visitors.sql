WITH users AS (
    SELECT user_pseudo_id, count(*) AS event_count,
           count(*) / (SELECT count(*) FROM raw_events) AS event_share,
           count(DISTINCT event_date) AS active_days, max(in_minute) AS peak_per_minute,
           count(DISTINCT country) AS country_count, sum(paid) AS revenue
    FROM (SELECT *, count(event_timestamp) OVER (
                        PARTITION BY user_pseudo_id, floor(event_timestamp / 60000000)) AS in_minute
          FROM (${kpi_events}))
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT *
FROM users
WHERE event_count > (SELECT list(event_count ORDER BY event_count)[ceil(0.99 * count(*))::INT]
                     FROM users)
