SELECT item_id, item_name, reported_category AS item_category,
       round(sum(item_revenue::DECIMAL(28, 6)), 2)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity_sold,
       count(*) AS total_transactions,
       sign(sum(exact_price)) * ((floor(abs(sum(exact_price)) * 200)::HUGEINT + count(price))
           // nullif(2 * count(price), 0)) / 100 AS avg_price
FROM (SELECT *, price::DECIMAL(28, 6) AS exact_price FROM (${sold_lines}))
WHERE event_date BETWEEN '20201101' AND '20210131'
GROUP BY item_id, item_name, reported_category
