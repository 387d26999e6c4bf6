SELECT event_date, total_orders, total_sessions, conversion_rate_pct FROM (${daily_metrics})
