SELECT grouping(device_category, country, traffic_medium) AS rolled_up,
       device_category, country, traffic_medium, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT started_session) AS total_sessions, count(DISTINCT order_id) AS total_orders,
       sum(paid) AS gross_revenue,
       100 * total_orders / nullif(total_sessions, 0) AS conversion_rate_pct
FROM (${kpi_events})
GROUP BY CUBE (device_category, country, traffic_medium)
HAVING count(*) > 0
