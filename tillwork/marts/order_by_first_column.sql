SELECT * FROM (${top_products}) ORDER BY ALL
