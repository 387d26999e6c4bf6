SELECT * EXCLUDE (total_orders, avg_order_value, conversion_rate_pct) FROM (${daily_metrics})
