WITH marts AS (
    SELECT 'daily_metrics' AS mart, event_date::VARCHAR AS label, gross_revenue AS revenue,
           total_orders AS orders
    FROM (${daily_metrics})
    UNION ALL
    SELECT 'weekly_metrics', week_start_date::VARCHAR, gross_revenue, total_orders
    FROM (${weekly_metrics})
    UNION ALL
    SELECT 'top_products', item_id, total_revenue, total_transactions FROM (${top_products})
)
SELECT mart, count(label) AS row_count,
       coalesce(sum(revenue::DECIMAL(28, 2)), 0)::DOUBLE AS revenue,
       coalesce(sum(orders), 0)::BIGINT AS order_count,
       min(label) AS first_key, max(label) AS last_key
FROM (VALUES ('daily_metrics'), ('weekly_metrics'), ('top_products')) names(mart)
LEFT JOIN marts USING (mart)
GROUP BY mart
