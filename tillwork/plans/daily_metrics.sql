-- DuckDB divides decimals as doubles, so ratios are rounded in whole numbers.
SELECT event_date,
       round(sum(gross), 2)::DOUBLE AS gross_revenue,
       round(sum(refund), 2)::DOUBLE AS refund_amount,
       round(sum(gross - refund), 2)::DOUBLE AS net_revenue,
       count(DISTINCT order_id) AS total_orders,
       sign(sum(gross)) * ((floor(abs(sum(gross)) * 200)::HUGEINT + total_orders)
           // nullif(2 * total_orders, 0)) / 100 AS avg_order_value,
       count(DISTINCT buyer) AS unique_customers,
       if(unique_customers > 0,
          count(DISTINCT buyer) FILTER (first_purchase_date = event_date), NULL) AS new_customers,
       unique_customers - new_customers AS returning_customers,
       if(bool_or(is_start), count(DISTINCT started_session), NULL) AS total_sessions,
       (20000 * total_orders + total_sessions) // nullif(2 * total_sessions, 0) / 100
           AS conversion_rate_pct
FROM (${kpi_events})
GROUP BY event_date
HAVING bool_or(is_purchase)
