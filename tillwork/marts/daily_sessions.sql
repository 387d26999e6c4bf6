SELECT event_date, count(DISTINCT started_session) AS total_sessions
FROM (${kpi_events})
WHERE is_start
GROUP BY ALL
