SELECT * FROM (${top_products}) ORDER BY revenue_rank, item_id, item_name, item_category
