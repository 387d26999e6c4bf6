SELECT week_start_date, year, total_sessions FROM (${weekly_metrics})
