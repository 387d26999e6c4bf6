SELECT * EXCLUDE (day, usable_category, reported_category) FROM (${sold_lines})
