SELECT event_date, user_pseudo_id, order_key, first_purchase_date
FROM (${kpi_events})
WHERE buyer IS NOT NULL
