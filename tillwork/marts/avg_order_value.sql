SELECT event_date, avg_order_value FROM (${daily_metrics})
