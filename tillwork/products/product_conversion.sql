WITH lines AS (${shopper_lines}),
judged AS (
    SELECT *, event_name = 'view_item' AND EXISTS (
                  SELECT 1 FROM lines p
                  WHERE p.event_name = 'purchase' AND p.item_id = v.item_id
                    AND p.user_pseudo_id = v.user_pseudo_id
                    AND p.event_timestamp - v.event_timestamp BETWEEN 0 AND 168 * 3600000000
              ) AS converted
    FROM lines v
    WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
)
SELECT item_id,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_item') AS viewers,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'add_to_cart') AS carters,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers,
       count(DISTINCT user_pseudo_id) FILTER (converted) AS converted_viewers,
       100 * converted_viewers / nullif(viewers, 0) AS view_to_buy_pct
FROM judged
GROUP BY item_id
