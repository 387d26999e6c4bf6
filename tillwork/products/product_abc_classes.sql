WITH products AS (
    SELECT item_id, sum(item_revenue::DECIMAL(28, 6)) AS sold FROM (${sold_lines}) GROUP BY ALL
),
placed AS (
    SELECT *, sum(sold) OVER (ORDER BY sold DESC) AS running, sum(sold) OVER () AS whole,
           running - sum(sold) OVER (PARTITION BY sold) AS ahead
    FROM products
)
SELECT item_id, sold::DOUBLE AS revenue, running / nullif(whole, 0) AS running_share,
       CASE WHEN ahead = 0 OR ahead * 100 < whole * 80 THEN 'A'
            WHEN ahead * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed
