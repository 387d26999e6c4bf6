WITH entries AS (
    SELECT country, week_start_date, gross FROM (${kpi_events})
    UNION ALL
    SELECT country, unnest((SELECT list(date_trunc('week', event_date)::DATE)
                            FROM (${loaded_calendar}))), 0
    FROM (SELECT DISTINCT country FROM raw_events)
),
weeks AS (
    SELECT country, week_start_date, sum(gross) AS sold, lag(sum(gross)) OVER series AS previous,
           sum(sum(gross)) OVER series AS running,
           sum(sum(gross)) OVER (PARTITION BY week_start_date) AS whole
    FROM entries
    GROUP BY country, week_start_date
    WINDOW series AS (PARTITION BY country ORDER BY week_start_date)
)
SELECT country, week_start_date, sold::DOUBLE AS revenue, previous::DOUBLE AS previous_revenue,
       if(previous > 0, 100 * (sold - previous) / previous, NULL) AS growth_pct,
       running::DOUBLE AS running_revenue, if(whole > 0, 100 * sold / whole, NULL) AS share_pct
FROM weeks
