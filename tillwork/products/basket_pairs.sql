WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS orders, count(DISTINCT basket) OVER () AS n
    FROM (${basket_contents})
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders,
       a.orders AS a_orders, b.orders AS b_orders,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * a.n / (a.orders * b.orders) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.orders, b.orders, a.n
HAVING count(*) >= 2
