WITH RECURSIVE contents AS (
    SELECT *, count(DISTINCT basket) OVER () AS n FROM (${basket_contents})
),
grown(item_ids, baskets, n) AS (
    SELECT [item_id], list(basket), n FROM contents
    GROUP BY item_id, n HAVING count(*) >= greatest(5, ceil(n / 1000))
    UNION ALL
    SELECT list_append(item_ids, item_id), list(basket), n
    FROM (SELECT item_ids, unnest(baskets) AS basket FROM grown) JOIN contents USING (basket)
    WHERE item_id > item_ids[-1]
    GROUP BY item_ids, item_id, n HAVING count(*) >= greatest(5, ceil(n / 1000))
)
SELECT item_ids, len(item_ids) AS set_size, len(baskets) AS order_count, len(baskets) / n AS support
FROM grown
