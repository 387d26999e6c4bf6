SELECT item_id, item_name, item_category, total_quantity_sold, quantity_rank FROM (${top_products})
