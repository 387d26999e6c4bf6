WITH orders AS (
    SELECT user_pseudo_id, event_timestamp AS ordered_at, order_id, sum(paid) AS revenue
    FROM (${kpi_events})
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
recent AS (SELECT * FROM (${touches}) WHERE ordered_at - event_timestamp <= 720 * 3600000000),
credits AS (
    SELECT order_id, revenue, coalesce(medium, '(unattributed)') AS traffic_medium,
           row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp, medium) AS place,
           count(*) OVER (PARTITION BY order_id) AS touches
    FROM orders LEFT JOIN recent USING (user_pseudo_id, ordered_at)
)
SELECT traffic_medium, count(DISTINCT order_id) AS orders_touched,
       sum(if(place = 1, revenue, 0)) AS first_touch_revenue,
       sum(if(place = touches, revenue, 0)) AS last_touch_revenue,
       sum(revenue / touches) AS linear_revenue
FROM credits
GROUP BY traffic_medium
