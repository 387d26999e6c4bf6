SELECT user_pseudo_id, session_id,
       if(min(event_date) FILTER (is_start) < '2020-10-01', 'train', 'test') AS split,
       count(*) FILTER (is_purchase) > 0 AS purchased
FROM (${kpi_events}) GROUP BY 1, 2 HAVING count(started_session) > 0
