WITH daily AS (SELECT ${kpi_decimals} FROM (${daily_metrics})),
weekly AS (SELECT ${kpi_decimals} FROM (${weekly_metrics})),
products AS (
    SELECT * REPLACE (total_revenue::DECIMAL(28, 2) AS total_revenue,
                      avg_price::DECIMAL(28, 2) AS avg_price)
    FROM (${top_products})
),
lines AS (
    SELECT 'Daily Metrics' AS report, row_number() OVER (ORDER BY event_date) AS row_no,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM daily
    UNION ALL
    SELECT 'Weekly Metrics', row_number() OVER (ORDER BY week_start_date, year),
           [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM weekly
    UNION ALL
    SELECT 'Top Products', row_number() OVER (ORDER BY item_id, item_name, item_category),
           [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM products
    UNION ALL SELECT 'Daily Metrics', 0, list(column_name) FROM (DESCRIBE FROM daily)
    UNION ALL SELECT 'Weekly Metrics', 0, list(column_name) FROM (DESCRIBE FROM weekly)
    UNION ALL SELECT 'Top Products', 0, list(column_name) FROM (DESCRIBE FROM products)
)
SELECT report, row_no, generate_subscripts(cells, 1) AS column_no,
       unnest([coalesce(c, '') FOR c IN cells]) AS cell
FROM lines
