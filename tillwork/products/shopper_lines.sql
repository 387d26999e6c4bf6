SELECT *
FROM (${explode_items})
WHERE item_id IS NOT NULL AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
