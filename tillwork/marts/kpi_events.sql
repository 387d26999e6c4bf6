SELECT *,
       event_name = 'purchase' AS is_purchase,
       event_name = 'session_start' AS is_start,
       if(is_purchase, purchase_revenue, 0)::DECIMAL(28, 6) AS gross,
       if(is_purchase, refund_value, 0)::DECIMAL(28, 6) AS refund,
       if(is_purchase, purchase_revenue, 0) AS paid,
       if(is_purchase, order_key, NULL) AS order_id,
       if(is_purchase, user_pseudo_id, NULL) AS buyer,
       if(is_start, user_pseudo_id || '_' || session_id, NULL) AS started_session,
       date_trunc('week', event_date)::DATE AS week_start_date,
       date_trunc('month', event_date)::DATE AS month_start,
       min(event_date) FILTER (event_name = 'purchase') OVER (PARTITION BY user_pseudo_id)
           AS first_purchase_date
FROM (${stage_events})
