SELECT item_id,
       first(name ORDER BY name_lines DESC, name) FILTER (name IS NOT NULL) AS item_name,
       first(usable_category ORDER BY category_lines DESC, usable_category)
           FILTER (usable_category IS NOT NULL) AS known_category,
       CASE WHEN known_category IS NULL THEN 'unlabelled'
            WHEN item_id[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS split
FROM (SELECT item_id, usable_category, nullif(item_name, '(not set)') AS name,
             count(*) OVER (PARTITION BY item_id, item_name) AS name_lines,
             count(*) OVER (PARTITION BY item_id, item_category) AS category_lines
      FROM (${categorized_lines}) WHERE item_id IS NOT NULL)
GROUP BY item_id HAVING count(name) > 0
