WITH refreshed AS (${refreshed_events}),
builds AS (
    SELECT 1::BIGINT AS build_no, * FROM (${mart_rows})
    UNION ALL
    SELECT 2, * FROM (WITH raw_events AS (SELECT * FROM refreshed) SELECT * FROM (${mart_rows}))
)
SELECT build_no, mart, position, label, revenue, order_count,
       100 * revenue / nullif(sum(revenue::DECIMAL(28, 2)) OVER (PARTITION BY build_no, mart), 0)
           AS share_pct
FROM builds
QUALIFY position <= 10
