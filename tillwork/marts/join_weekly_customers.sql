SELECT week_start_date, year, gross_revenue, refund_amount, net_revenue,
       new_customers, returning_customers
FROM (${weekly_metrics})
