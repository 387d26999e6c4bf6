SELECT DISTINCT user_pseudo_id || '_' || event_timestamp AS basket, item_id
FROM (${sold_lines})
WHERE basket IS NOT NULL
