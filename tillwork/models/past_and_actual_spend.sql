SELECT user_pseudo_id, -max(day) FILTER (day < 0) AS recency_days,
       sum(paid) FILTER (day < 0) AS past_spend,
       sum(if(day BETWEEN 0 AND 55, paid, 0)) AS actual_spend
FROM (SELECT *, event_date - DATE '2020-09-21' AS day FROM (${kpi_events}))
WHERE buyer IS NOT NULL GROUP BY 1 HAVING min(day) < 0
