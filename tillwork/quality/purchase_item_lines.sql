SELECT day AS event_date, user_pseudo_id || '_' || event_timestamp AS order_key, line_no,
       item_id, item_name, reported_category AS item_category, price, quantity, item_revenue,
       CASE WHEN item_id IS NULL THEN 'no_id'
            WHEN item_name IS NULL OR item_name = '(not set)' THEN 'no_name'
            WHEN item_revenue IS NULL OR item_revenue <= 0 THEN 'no_revenue' END AS reject_reason
FROM (${categorized_lines})
WHERE event_name = 'purchase'
