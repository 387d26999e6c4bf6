SELECT c.user_pseudo_id, c.event_timestamp AS checkout_micros,
       min(p.event_timestamp) AS purchase_micros,
       if(purchase_micros IS NULL, 'abandoned', 'completed') AS outcome
FROM (SELECT * FROM shop_events WHERE event_name = 'begin_checkout') c
LEFT JOIN (SELECT * FROM shop_events WHERE event_name = 'purchase') p
    ON p.user_pseudo_id = c.user_pseudo_id
   AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + 3600000000
WHERE c.user_pseudo_id IS NOT NULL AND c.event_timestamp IS NOT NULL
GROUP BY c.user_pseudo_id, c.event_timestamp
