WITH daily AS (${daily_metrics}), weekly AS (${weekly_metrics}), products AS (${top_products}),
null_counts AS (
    SELECT 'daily_metrics' AS mart, count(*) AS checked_rows, count(*) - count(COLUMNS(*))
    FROM daily
    UNION ALL BY NAME
    SELECT 'weekly_metrics' AS mart, count(*) AS checked_rows, count(*) - count(COLUMNS(*))
    FROM weekly
    UNION ALL BY NAME
    SELECT 'top_products' AS mart, count(*) AS checked_rows, count(*) - count(COLUMNS(*))
    FROM products
),
checks AS (
    SELECT mart, 'not_null' AS check_name, column_name, checked_rows, failures
    FROM null_counts
    UNPIVOT (failures FOR column_name IN (
        gross_revenue, total_orders, avg_order_value, new_customers, conversion_rate_pct,
        total_revenue, total_quantity_sold))
    UNION ALL
    SELECT 'daily_metrics', 'unique', 'event_date', (SELECT count(*) FROM daily), count(*)
    FROM (SELECT event_date FROM daily GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT mart, 'row_count', '*', checked_rows, (checked_rows = 0)::BIGINT FROM null_counts
)
SELECT *, failures = 0 AS passed,
       column_name NOT IN ('avg_order_value', 'new_customers', 'conversion_rate_pct',
                           'total_quantity_sold') AS blocking
FROM checks
