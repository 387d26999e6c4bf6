WITH runs AS (
    SELECT run_no::BIGINT AS run_no, event_date,
           CASE WHEN event_date IN (SELECT event_date FROM raw_events) THEN 'skipped'
                WHEN event_date IN (SELECT event_date FROM shop_events) THEN 'ingested'
                ELSE 'empty' END AS status
    FROM (VALUES (1, '20201115'), (2, '20201201'), (3, '20210106')) r(run_no, event_date)
),
landed AS (
    SELECT 0 AS run_no, * FROM raw_events
    UNION ALL BY NAME
    SELECT run_no, e.* FROM (${flat_events}) e JOIN runs USING (event_date)
    WHERE status = 'ingested'
),
built AS (
    SELECT 1 AS run_no, * FROM (WITH raw_events AS (FROM landed WHERE run_no <= 1) ${mart_rows})
    UNION ALL
    SELECT 2, * FROM (WITH raw_events AS (FROM landed WHERE run_no <= 2) ${mart_rows})
    UNION ALL
    SELECT 3, * FROM (WITH raw_events AS (FROM landed) ${mart_rows})
),
judged AS (
    SELECT *, (SELECT count(*) FROM landed WHERE landed.run_no = runs.run_no) AS rows_added,
           status <> 'empty'
               AND (SELECT count(DISTINCT mart) FROM built WHERE built.run_no = runs.run_no) = 3
               AS published
    FROM runs
),
standing AS (
    SELECT *, max(run_no) FILTER (published) OVER (ORDER BY run_no) AS shown,
           unnest(['Daily Metrics', 'Weekly Metrics', 'Top Products']) AS report
    FROM judged
)
SELECT s.run_no, s.report, event_date, status, rows_added, published, count(label) AS row_count,
       coalesce(sum(revenue::DECIMAL(28, 2)), 0)::DOUBLE AS revenue,
       coalesce(sum(order_count), 0)::BIGINT AS order_count
FROM standing s
LEFT JOIN built b ON b.run_no = s.shown AND b.report = s.report
GROUP BY ALL
