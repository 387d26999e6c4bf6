SELECT DISTINCT user_pseudo_id || '_' || event_timestamp AS order_key,
       strptime(event_date, '%Y%m%d')::DATE AS event_date,
       nullif(ecommerce.transaction_id, '(not set)') AS transaction_id,
       coalesce(ecommerce.purchase_revenue, 0) AS purchase_revenue
FROM shop_events
WHERE event_name = 'purchase' AND order_key IS NOT NULL
