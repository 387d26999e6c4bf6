SELECT date_trunc('week', day)::DATE AS week, item_id, count(*),
       sum(count(*)) OVER (PARTITION BY week)::BIGINT
FROM (${categorized_lines})
WHERE item_id IS NOT NULL AND event_name IN ('view_item', 'view_item_list')
GROUP BY week, item_id
