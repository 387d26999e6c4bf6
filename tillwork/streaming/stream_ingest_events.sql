SELECT event_date, event_name, count(*) AS row_count, count(session_id) AS rows_with_session,
       count(*) FILTER (session_engaged = '1') AS engaged_rows,
       coalesce(sum(purchase_revenue), 0) AS revenue
FROM (${flat_events})
GROUP BY ALL
