WITH purchases AS (
    SELECT strptime(event_date, '%Y%m%d')::DATE AS day, coalesce(len(items), 0) AS lines,
           coalesce(ecommerce.purchase_revenue, 0)::DECIMAL(28, 6) AS paid,
           coalesce(list_sum([i.item_revenue::DECIMAL(28, 6) FOR i IN items]), 0) AS listed,
           coalesce(list_sum([i.item_revenue::DECIMAL(28, 6) FOR i IN items
                              IF i.item_id IS NOT NULL AND i.item_name <> '(not set)'
                                 AND i.item_revenue > 0]), 0) AS sold
    FROM shop_events
    WHERE event_name = 'purchase'
)
SELECT day AS event_date, count(*) AS purchase_rows, sum(paid)::DOUBLE AS event_revenue,
       sum(sold)::DOUBLE AS valid_item_revenue, sum(listed - sold)::DOUBLE AS dropped_item_revenue,
       sum(paid - listed)::DOUBLE AS unexplained_revenue,
       count(*) FILTER (lines = 0) AS rows_without_items,
       count(*) FILTER (lines > 0 AND abs(paid - listed) > 0.01) AS mismatched_rows
FROM purchases
GROUP BY day
