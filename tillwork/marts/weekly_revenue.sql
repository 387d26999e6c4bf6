SELECT week_start_date, year, gross_revenue, refund_amount, net_revenue FROM (${weekly_metrics})
