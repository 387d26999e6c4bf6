WITH events AS (
    SELECT strptime(event_date, '%Y%m%d')::DATE AS day,
           epoch_us(arrived_at) > epoch_us(day + INTERVAL 78 HOUR) AS late,
           if(event_name = 'purchase', coalesce(ecommerce.purchase_revenue, 0), 0) AS revenue
    FROM shop_events
)
SELECT day AS event_date, count(*) FILTER (NOT late) AS accepted_rows,
       count(*) FILTER (late) AS late_rows, sum(if(late, 0, revenue)) AS accepted_revenue,
       sum(if(late, revenue, 0)) AS late_revenue
FROM events
GROUP BY day
