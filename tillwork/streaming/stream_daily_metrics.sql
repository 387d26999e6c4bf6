SELECT event_date, gross_revenue, net_revenue, total_orders, unique_customers, new_customers,
       total_sessions
FROM (${daily_metrics})
