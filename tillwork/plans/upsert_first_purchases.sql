WITH purchases AS (
    SELECT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS day, stored
    FROM (SELECT user_pseudo_id, event_date, event_name, true AS stored FROM raw_events
          UNION ALL
          SELECT user_pseudo_id, event_date, event_name, false FROM shop_events)
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, min(day) AS first_purchase_date, max(day) AS last_purchase_date,
       min(day) FILTER (stored) AS previous_first_date,
       CASE WHEN NOT bool_or(stored) THEN 'inserted'
            WHEN min(day) < min(day) FILTER (stored) OR max(day) > max(day) FILTER (stored)
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM purchases
GROUP BY user_pseudo_id
