SELECT week_start_date, year, total_orders FROM (${weekly_metrics})
