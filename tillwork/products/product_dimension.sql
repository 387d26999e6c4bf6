WITH lines AS (
    SELECT item_id, day, nullif(item_name, '(not set)') AS name, usable_category AS category,
           count(*) OVER (PARTITION BY item_id, day, item_name) AS name_lines,
           count(*) OVER (PARTITION BY item_id, item_category) AS category_lines
    FROM (${categorized_lines})
    WHERE item_id IS NOT NULL
)
SELECT item_id,
       first(name ORDER BY day DESC, name_lines DESC, name) FILTER (name IS NOT NULL) AS item_name,
       coalesce(first(category ORDER BY category_lines DESC, category)
                    FILTER (category IS NOT NULL), 'Uncategorized') AS item_category,
       count(DISTINCT name) AS name_count, count(DISTINCT category) AS category_count,
       min(day) AS first_seen_date, max(day) AS last_seen_date
FROM lines
GROUP BY item_id
