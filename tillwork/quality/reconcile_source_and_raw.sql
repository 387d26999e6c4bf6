WITH source AS (SELECT event_date, event_timestamp, event_name, user_pseudo_id FROM shop_events),
raw AS (SELECT event_date, event_timestamp, event_name, user_pseudo_id FROM raw_events),
tagged AS (
    SELECT event_date, 'source' AS tag,
           if(event_name = 'purchase', ecommerce.purchase_revenue, 0) AS revenue
    FROM shop_events
    UNION ALL
    SELECT event_date, 'raw', if(event_name = 'purchase', purchase_revenue, 0) FROM raw_events
    UNION ALL SELECT event_date, 'missing', 0 FROM (FROM source EXCEPT ALL FROM raw)
    UNION ALL SELECT event_date, 'surplus', 0 FROM (FROM raw EXCEPT ALL FROM source)
)
SELECT event_date,
       count(*) FILTER (tag = 'source') AS source_rows, count(*) FILTER (tag = 'raw') AS raw_rows,
       count(*) FILTER (tag = 'missing') AS missing_rows,
       count(*) FILTER (tag = 'surplus') AS surplus_rows,
       coalesce(sum(revenue) FILTER (tag = 'source'), 0) AS source_revenue,
       coalesce(sum(revenue) FILTER (tag = 'raw'), 0) AS raw_revenue,
       CASE WHEN raw_rows = 0 THEN 'not_loaded' WHEN source_rows = 0 THEN 'not_in_source'
            WHEN missing_rows + surplus_rows = 0 THEN 'equal' ELSE 'differs' END AS status
FROM tagged
GROUP BY event_date
