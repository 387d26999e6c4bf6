SELECT user_pseudo_id, session_id, min(event_timestamp) AS start_micros,
       max(event_timestamp) AS end_micros, count(*) AS event_count,
       max(CASE event_name WHEN 'view_item' THEN 1 WHEN 'add_to_cart' THEN 2
                           WHEN 'begin_checkout' THEN 3 WHEN 'purchase' THEN 4
                           ELSE 0 END)::BIGINT AS furthest_step,
       coalesce(sum(purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue
FROM (${flat_events})
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
