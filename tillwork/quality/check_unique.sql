SELECT order_key, count(*) AS row_count
FROM (${stage_events})
WHERE event_name = 'purchase' AND order_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
