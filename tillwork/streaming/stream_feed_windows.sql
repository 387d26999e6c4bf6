WITH lines AS (
    SELECT doc, (doc ->> 'event_name') = 'purchase' AS is_purchase,
           doc -> '$.ecommerce.purchase_revenue' AS amount,
           epoch_us(received_at) // 900000000 - unnest([0, 1, 2, 3]) AS quarter
    FROM (${feed_documents})
)
SELECT to_timestamp(quarter * 900) AS window_start, count(*) AS line_count,
       count(*) - count(doc) AS malformed_count, count(*) FILTER (is_purchase) AS purchase_count,
       coalesce(sum(try_cast(amount AS DOUBLE))
           FILTER (is_purchase AND json_type(amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE')), 0)
           AS revenue
FROM lines
GROUP BY quarter
