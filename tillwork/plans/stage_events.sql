SELECT * EXCLUDE (operating_system) REPLACE (
           strptime(event_date, '%Y%m%d')::DATE AS event_date,
           session_engaged IS NOT DISTINCT FROM '1' AS session_engaged,
           nullif(transaction_id, '(not set)') AS transaction_id,
           coalesce(purchase_revenue, 0) AS purchase_revenue,
           coalesce(refund_value, 0) AS refund_value,
           coalesce(tax_value, 0) AS tax_value,
           coalesce(shipping_value, 0) AS shipping_value),
       user_pseudo_id || '_' || event_timestamp AS order_key
FROM raw_events
