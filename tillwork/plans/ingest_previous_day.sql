WITH runs AS (
    SELECT run_no::BIGINT AS run_no, event_date,
           event_date IN (SELECT event_date FROM raw_events)
               OR (event_date IN (SELECT event_date FROM shop_events)
                   AND run_no > min(run_no) OVER (PARTITION BY event_date)) AS loaded,
           (SELECT count(*) FROM shop_events s WHERE s.event_date = r.event_date) AS offered
    FROM (VALUES (1, '20201115'), (2, '20201116'), (3, '20201116'), (4, '20210106'))
        r(run_no, event_date)
)
SELECT run_no, event_date,
       CASE WHEN loaded THEN 'skipped' WHEN offered > 0 THEN 'ingested' ELSE 'empty' END AS status,
       if(loaded, 0, offered) AS rows_added,
       ((SELECT count(*) FROM raw_events) + sum(rows_added) OVER (ORDER BY run_no))::BIGINT
           AS table_rows
FROM runs
