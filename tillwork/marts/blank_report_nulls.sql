SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (SELECT ${kpi_decimals} FROM (${daily_metrics}))
