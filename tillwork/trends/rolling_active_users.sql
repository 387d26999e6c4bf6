SELECT c.event_date,
       count(DISTINCT user_pseudo_id) FILTER (e.event_date = c.event_date) AS users_1d,
       count(DISTINCT user_pseudo_id) FILTER (e.event_date > c.event_date - 7) AS users_7d,
       count(DISTINCT user_pseudo_id) AS users_28d, count(DISTINCT buyer) AS buyers_28d,
       coalesce(sum(paid), 0) AS revenue_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM (${loaded_calendar}) c
LEFT JOIN (${kpi_events}) e ON e.event_date BETWEEN c.event_date - 27 AND c.event_date
GROUP BY c.event_date
