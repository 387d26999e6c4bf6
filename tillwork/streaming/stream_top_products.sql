SELECT item_id, round(sum(item_revenue::DECIMAL(28, 6)), 2)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity_sold, count(*) AS total_transactions,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM (${sold_lines})
GROUP BY item_id
QUALIFY revenue_rank <= 20
