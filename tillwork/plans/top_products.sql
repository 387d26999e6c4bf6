SELECT *,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
       rank() OVER (ORDER BY total_quantity_sold DESC NULLS LAST) AS quantity_rank
FROM (${product_totals})
