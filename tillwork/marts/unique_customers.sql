SELECT event_date, unique_customers FROM (${daily_metrics})
