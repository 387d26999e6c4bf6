SELECT user_pseudo_id,
       (SELECT max(event_date) FROM (${stage_events})) - max(event_date) AS recency_days,
       count(DISTINCT event_date) AS purchase_days, greatest(sum(paid), 0) AS spend
FROM (${kpi_events}) WHERE buyer IS NOT NULL GROUP BY 1
