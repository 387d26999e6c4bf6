SELECT item_id, item_name, item_category, total_revenue, revenue_rank FROM (${top_products})
