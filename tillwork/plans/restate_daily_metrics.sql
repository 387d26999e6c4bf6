WITH corrected AS (
    SELECT * FROM raw_events WHERE event_date NOT IN (SELECT event_date FROM shop_events)
    UNION ALL BY NAME
    SELECT * FROM (${flat_events})
),
earlier AS (${daily_metrics}),
later AS (WITH raw_events AS (SELECT * FROM corrected) SELECT * FROM (${daily_metrics}))
SELECT event_date,
       CASE WHEN earlier.event_date IS NULL THEN 'inserted'
            WHEN later.event_date IS NULL THEN 'deleted' ELSE 'updated' END AS outcome,
       earlier.gross_revenue AS gross_before, later.gross_revenue AS gross_after,
       earlier.total_orders AS orders_before, later.total_orders AS orders_after,
       earlier.new_customers AS new_customers_before, later.new_customers AS new_customers_after
FROM earlier FULL JOIN later USING (event_date)
WHERE event_date NOT IN (SELECT event_date FROM (FROM earlier INTERSECT FROM later))
