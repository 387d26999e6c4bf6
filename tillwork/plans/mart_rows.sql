SELECT 'daily_metrics' AS mart, 'Daily Metrics' AS report, event_date::VARCHAR AS label,
       gross_revenue AS revenue, total_orders AS order_count,
       row_number() OVER (ORDER BY gross_revenue DESC, event_date) AS position
FROM (${daily_metrics})
UNION ALL
SELECT 'weekly_metrics', 'Weekly Metrics', week_start_date::VARCHAR, gross_revenue, total_orders,
       row_number() OVER (ORDER BY gross_revenue DESC, week_start_date, year)
FROM (${weekly_metrics})
UNION ALL
SELECT 'top_products', 'Top Products', item_id, total_revenue, total_transactions,
       row_number() OVER (ORDER BY total_revenue DESC, item_id, item_name, item_category)
FROM (${top_products})
