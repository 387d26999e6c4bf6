WITH events AS (
    SELECT *, strptime(event_date, '%Y%m%d')::DATE AS day
    FROM (${flat_events})
    WHERE transaction_id NOT IN ('', '(not set)')
),
refunds AS (
    SELECT transaction_id, count(*) AS refund_count, min(day) AS first_refund_date,
           sum(coalesce(refund_value, 0)::DECIMAL(28, 6)) AS given_back
    FROM (SELECT transaction_id, event_timestamp, refund_value, min(day) AS day
          FROM events WHERE event_name = 'refund' GROUP BY ALL)
    GROUP BY ALL
),
purchases AS (
    SELECT transaction_id, min(day) AS purchase_date,
           max(coalesce(purchase_revenue, 0)::DECIMAL(28, 6)) AS taken
    FROM events WHERE event_name = 'purchase' GROUP BY ALL
)
SELECT transaction_id, refund_count, given_back::DOUBLE AS refunded, first_refund_date,
       purchase_date, taken::DOUBLE AS paid, first_refund_date - purchase_date AS days_to_refund,
       CASE WHEN taken IS NULL THEN 'orphan' WHEN abs(given_back - taken) <= 0.01 THEN 'full'
            WHEN given_back < taken THEN 'partial' ELSE 'excess' END AS status
FROM refunds LEFT JOIN purchases USING (transaction_id)
