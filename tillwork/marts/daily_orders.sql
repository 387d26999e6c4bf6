SELECT event_date, total_orders FROM (${daily_metrics})
