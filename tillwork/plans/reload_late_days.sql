WITH stored AS (
    SELECT event_date, count(*) AS n, sum(purchase_revenue) AS revenue FROM raw_events GROUP BY ALL
),
written AS (
    SELECT event_date, count(*) AS n, sum(ecommerce.purchase_revenue) AS revenue
    FROM shop_events
    WHERE event_date >= '20201114' OR event_date NOT IN (SELECT event_date FROM stored)
    GROUP BY ALL
)
SELECT event_date,
       CASE WHEN written.n IS NULL THEN 'unchanged'
            WHEN stored.n IS NULL THEN 'ingested' ELSE 'replaced' END AS status,
       coalesce(stored.n, 0) AS rows_before,
       coalesce(written.n, stored.n, 0) AS rows_after,
       coalesce(if(written.n IS NULL, stored.revenue, written.revenue), 0) AS revenue_after
FROM (${requested_days})
LEFT JOIN stored USING (event_date)
LEFT JOIN written USING (event_date)
WHERE event_date <= '20201116'
