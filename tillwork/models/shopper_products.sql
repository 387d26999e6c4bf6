SELECT user_pseudo_id, item_id, bool_or(event_date < '20210101') AS met_before,
       bool_or(event_date < '20210101' AND event_name = 'purchase') AS bought_before,
       bool_or(event_date >= '20210101' AND event_name = 'purchase') AS bought_later
FROM (${explode_items})
WHERE user_pseudo_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
