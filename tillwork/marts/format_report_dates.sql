SELECT * REPLACE (week_start_date::VARCHAR AS week_start_date,
                  week_end_date::VARCHAR AS week_end_date)
FROM (${weekly_metrics})
