WITH products AS (
    SELECT * REPLACE (total_revenue::DECIMAL(28, 2) AS total_revenue,
                      avg_price::DECIMAL(28, 2) AS avg_price)
    FROM (${top_products})
)
SELECT row_number() OVER (ORDER BY revenue_rank, item_id, item_name, item_category) AS row_no,
       coalesce(COLUMNS(*)::VARCHAR, '')
FROM products
UNION ALL
SELECT 0, 'item_id', 'item_name', 'item_category', 'total_revenue', 'total_quantity_sold',
       'total_transactions', 'avg_price', 'revenue_rank', 'quantity_rank'
