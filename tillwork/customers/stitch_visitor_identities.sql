WITH RECURSIVE events AS (
    SELECT user_pseudo_id,
           nullif([p.value.string_value FOR p IN event_params IF p.key = 'account_id'][1], '')
               AS account,
           min(strptime(event_date, '%Y%m%d')::DATE) FILTER (event_name = 'purchase') AS bought_on
    FROM shop_events
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY ALL
),
reached(user_pseudo_id, origin) AS (
    SELECT DISTINCT user_pseudo_id, user_pseudo_id FROM events
    UNION
    SELECT b.user_pseudo_id, origin
    FROM reached JOIN events a USING (user_pseudo_id) JOIN events b USING (account)
    WHERE origin < b.user_pseudo_id
),
members AS (
    SELECT user_pseudo_id, min(origin) AS customer_id, min(bought_on) AS bought_on
    FROM reached JOIN events USING (user_pseudo_id)
    GROUP BY ALL
)
SELECT user_pseudo_id, customer_id, count(*) OVER customer AS id_count,
       min(bought_on) OVER customer AS first_purchase_date
FROM members
WINDOW customer AS (PARTITION BY customer_id)
