WITH days AS (
    SELECT item_id, day, price
    FROM (${categorized_lines})
    WHERE item_id IS NOT NULL AND price > 0
    GROUP BY item_id, day, price
    QUALIFY row_number() OVER (PARTITION BY item_id, day ORDER BY count(*) DESC, price) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY day)
              - row_number() OVER (PARTITION BY item_id, price ORDER BY day) AS run
    FROM days
)
SELECT item_id, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY item_id ORDER BY min(day)) AS valid_to,
       price, count(*) AS days_observed
FROM runs
GROUP BY item_id, price, run
