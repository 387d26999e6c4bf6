WITH known AS (FROM shop_events WHERE event_date < '2021' AND user_pseudo_id IS NOT NULL)
SELECT item_id, item_category
FROM (WITH shop_events AS (FROM known) FROM (${product_dimension}))
