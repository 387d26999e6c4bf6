SELECT order_key, user_pseudo_id, min(event_date) AS order_date, count(*) AS row_count,
       sum(purchase_revenue) AS revenue, sum(refund_value) AS refund, sum(tax_value) AS tax,
       sum(shipping_value) AS shipping, min(transaction_id) AS transaction_id,
       row_number() OVER history AS order_number,
       min(event_date) - lag(min(event_date)) OVER history AS days_since_previous
FROM (${stage_events})
WHERE event_name = 'purchase' AND order_key IS NOT NULL
GROUP BY order_key, user_pseudo_id, event_timestamp
WINDOW history AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
