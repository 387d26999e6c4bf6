SELECT user_pseudo_id, min(event_date) AS first_seen_date, first_purchase_date,
       max(event_date) FILTER (is_purchase) AS last_purchase_date,
       first_purchase_date - min(event_date) AS days_to_first_purchase,
       count(DISTINCT event_date) FILTER (is_purchase) AS purchase_days,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT started_session) AS total_sessions,
       sum(gross)::DOUBLE AS gross_revenue, sum(gross - refund)::DOUBLE AS net_revenue
FROM (${kpi_events})
WHERE user_pseudo_id IS NOT NULL AND first_purchase_date IS NOT NULL
GROUP BY user_pseudo_id, first_purchase_date
