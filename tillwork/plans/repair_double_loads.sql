SELECT event_date, count(DISTINCT ingested_at) AS load_count, count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_after,
       coalesce(sum(purchase_revenue) FILTER (NOT kept AND event_name = 'purchase'), 0)
           AS revenue_removed
FROM (SELECT *, ingested_at = max(ingested_at) OVER (PARTITION BY event_date) AS kept
      FROM raw_events)
GROUP BY event_date
