SELECT item_category, reported_category, count(*) AS line_count
FROM (${categorized_lines})
GROUP BY ALL
