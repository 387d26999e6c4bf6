SELECT month_start, traffic_source, traffic_medium, sum(paid) AS gross_revenue,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT buyer) AS unique_customers,
       count(DISTINCT buyer) FILTER (first_purchase_date >= month_start) AS new_customers,
       count(DISTINCT started_session) AS total_sessions,
       gross_revenue / nullif(total_orders, 0) AS avg_order_value,
       100 * total_orders / nullif(total_sessions, 0) AS conversion_rate_pct
FROM (${kpi_events})
GROUP BY month_start, traffic_source, traffic_medium
