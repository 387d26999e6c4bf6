SELECT grain, period_start, count(*) AS row_count, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT started_session) AS session_count
FROM (SELECT user_pseudo_id, started_session, unnest(['day', 'week', 'month', 'all']) AS grain,
             unnest([event_date, week_start_date, month_start, min(event_date) OVER ()])
                 AS period_start
      FROM (${kpi_events}))
GROUP BY ALL
