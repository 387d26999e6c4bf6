WITH dated AS (SELECT *, isoyear(event_date) AS year FROM (${kpi_events}))
${week_kpis}
