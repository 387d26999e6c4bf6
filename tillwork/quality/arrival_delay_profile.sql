WITH events AS (
    SELECT strptime(event_date, '%Y%m%d')::DATE AS day,
           epoch_us(arrived_at) - event_timestamp AS delay,
           epoch_us(arrived_at) > epoch_us(day + INTERVAL 30 HOUR) AS missed,
           if(event_name = 'purchase', ecommerce.purchase_revenue, 0) AS revenue
    FROM shop_events
)
SELECT day AS event_date, count(*) AS row_count,
       list(delay ORDER BY delay)[ceil(0.5 * count(delay))::INT] AS median_delay,
       list(delay ORDER BY delay)[ceil(0.95 * count(delay))::INT] AS p95_delay,
       list(delay ORDER BY delay)[ceil(0.99 * count(delay))::INT] AS p99_delay,
       count(*) FILTER (delay > 86400000000) AS over_24h,
       count(*) FILTER (delay > 172800000000) AS over_48h,
       count(*) FILTER (missed) AS missed_rows,
       coalesce(sum(revenue) FILTER (missed), 0) AS missed_revenue
FROM events
GROUP BY day
