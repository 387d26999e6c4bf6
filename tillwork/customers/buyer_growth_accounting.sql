WITH months AS (
    SELECT DISTINCT date_trunc('month', event_date)::DATE AS month_start FROM (${loaded_calendar})
),
states AS (
    SELECT m.month_start, buyer, bool_or(e.month_start = m.month_start) AS active,
           bool_or(e.month_start + INTERVAL 1 MONTH = m.month_start) AS just_before,
           bool_or(e.month_start < m.month_start) AS ever_before
    FROM months m
    LEFT JOIN (${kpi_events}) e ON e.month_start <= m.month_start AND buyer IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, count(*) FILTER (active) AS active_buyers,
       count(*) FILTER (active AND NOT ever_before) AS new_buyers,
       count(*) FILTER (active AND just_before) AS retained_buyers,
       count(*) FILTER (active AND ever_before AND NOT just_before) AS won_back_buyers,
       count(*) FILTER (just_before AND NOT active) AS lapsed_buyers
FROM states
GROUP BY month_start
