WITH dated AS (SELECT *, year(event_date) AS year FROM (${kpi_events}))
${week_kpis}
