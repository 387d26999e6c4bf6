SELECT event_date, new_customers, returning_customers
FROM (${daily_metrics})
WHERE unique_customers > 0
