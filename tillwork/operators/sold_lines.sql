SELECT *
FROM (${categorized_lines})
WHERE event_name = 'purchase' AND item_id IS NOT NULL AND item_name <> '(not set)'
  AND item_revenue > 0
