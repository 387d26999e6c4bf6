SELECT week_start_date, item_category, item_id, sold::DOUBLE AS revenue,
       rank() OVER (shelf ORDER BY sold DESC) AS revenue_rank,
       100 * sold / nullif(sum(sold) OVER shelf, 0) AS share_pct
FROM (SELECT date_trunc('week', day)::DATE AS week_start_date, reported_category AS item_category,
             item_id, sum(item_revenue::DECIMAL(28, 6)) AS sold
      FROM (${sold_lines})
      GROUP BY ALL)
WINDOW shelf AS (PARTITION BY week_start_date, item_category)
QUALIFY revenue_rank <= 3
