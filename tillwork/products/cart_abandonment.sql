SELECT user_pseudo_id, item_id, max(event_timestamp) FILTER (added) AS last_added_micros,
       count(DISTINCT event_timestamp) FILTER (added) AS times_added,
       first(price ORDER BY event_timestamp DESC, price DESC NULLS LAST) FILTER (added) AS price,
       bool_or(NOT added) AS bought_before
FROM (SELECT *, event_name = 'add_to_cart' AS added FROM (${shopper_lines}))
WHERE event_name IN ('add_to_cart', 'purchase')
GROUP BY user_pseudo_id, item_id
HAVING first(added ORDER BY event_timestamp DESC, added)
