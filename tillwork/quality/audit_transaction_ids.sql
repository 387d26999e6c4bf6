SELECT transaction_id, count(*) AS row_count, count(DISTINCT buyer) AS user_count,
       count(DISTINCT order_id) AS order_count,
       CASE WHEN user_count > 1 THEN 'shared' WHEN order_count > 1 THEN 'refired'
            ELSE 'repeated' END AS verdict,
       sum(gross)::DOUBLE AS counted_revenue, (sum(gross) - max(gross))::DOUBLE AS excess_revenue
FROM (${kpi_events})
WHERE is_purchase AND transaction_id <> ''
GROUP BY transaction_id
HAVING count(*) > 1
