SELECT event_date,
       CASE WHEN count(ingested_at) > 0 THEN 'skipped'
            WHEN count(e.event_date) > 0 THEN 'ingested' ELSE 'empty' END AS status,
       count(e.event_date) - count(ingested_at) AS rows_added,
       count(e.event_date) AS rows_after,
       count(session_id) AS rows_with_session,
       coalesce(sum(purchase_revenue), 0) AS revenue
FROM (${requested_days})
LEFT JOIN (${refreshed_events}) e USING (event_date)
GROUP BY event_date
