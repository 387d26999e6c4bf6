-- The ten KPIs per week and year of a relation `dated`. Ratios are rounded in whole numbers.
SELECT week_start_date, week_start_date + 6 AS week_end_date,
       weekofyear(week_start_date) AS iso_week_number, year,
       round(sum(gross), 2)::DOUBLE AS gross_revenue,
       round(sum(refund), 2)::DOUBLE AS refund_amount,
       round(sum(gross - refund), 2)::DOUBLE AS net_revenue,
       count(DISTINCT order_id) AS total_orders,
       sign(sum(gross)) * (((abs(round(sum(gross), 2)) * 200)::HUGEINT + total_orders)
           // nullif(2 * total_orders, 0)) / 100 AS avg_order_value,
       any_value(buyers) AS unique_customers,
       any_value(new_buyers) AS new_customers,
       any_value(buyers - new_buyers) AS returning_customers,
       count(DISTINCT started_session) AS total_sessions,
       (20000 * total_orders + total_sessions) // nullif(2 * total_sessions, 0) / 100
           AS conversion_rate_pct
FROM dated
LEFT JOIN (
    SELECT week_start_date, count(DISTINCT buyer) AS buyers,
           count(DISTINCT buyer) FILTER (first_purchase_date >= week_start_date) AS new_buyers
    FROM dated
    WHERE buyer IS NOT NULL
    GROUP BY ALL
) USING (week_start_date)
GROUP BY week_start_date, year
