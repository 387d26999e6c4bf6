SELECT *, strptime(event_date, '%Y%m%d')::DATE AS day,
       CASE WHEN item_category NOT IN ('', '(not set)')
             AND lower(item_category) <> 'uncategorized items'
            THEN item_category END AS usable_category,
       coalesce(usable_category, 'Uncategorized') AS reported_category
FROM (${explode_items})
