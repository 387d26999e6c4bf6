SELECT event_date, gross_revenue, refund_amount, net_revenue FROM (${daily_metrics})
