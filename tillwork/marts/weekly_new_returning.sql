SELECT DISTINCT week_start_date, new_customers, returning_customers
FROM (${weekly_metrics})
WHERE unique_customers > 0
