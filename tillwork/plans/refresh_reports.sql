WITH refreshed AS (${refreshed_events})
SELECT * FROM (
    WITH raw_events AS (SELECT * FROM refreshed)
    SELECT 'Daily Metrics' AS report, row_number() OVER (ORDER BY event_date) AS row_no,
           event_date::VARCHAR AS label, gross_revenue AS revenue, total_orders AS order_count,
           new_customers, total_sessions
    FROM (${daily_metrics})
    UNION ALL
    SELECT 'Weekly Metrics', row_number() OVER (ORDER BY week_start_date, year),
           week_start_date::VARCHAR, gross_revenue, total_orders, new_customers, total_sessions
    FROM (${weekly_metrics})
    UNION ALL
    SELECT 'Top Products', row_number() OVER (ORDER BY item_id, item_name, item_category),
           item_id, total_revenue, total_transactions, NULL, NULL
    FROM (${top_products})
)
