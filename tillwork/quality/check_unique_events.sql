SELECT event_date, event_timestamp, event_name, user_pseudo_id, count(*) AS row_count,
       count(DISTINCT ingested_at) AS load_count,
       count(DISTINCT (session_id, session_engaged, traffic_source, traffic_medium, transaction_id,
                       purchase_revenue, refund_value, tax_value, shipping_value, device_category,
                       operating_system, country)) AS variant_count,
       max(in_load) AS most_in_one_load
FROM (SELECT *, count(*) OVER (PARTITION BY event_date, event_timestamp, event_name,
                                            user_pseudo_id, ingested_at) AS in_load
      FROM raw_events)
GROUP BY ALL
HAVING count(*) > 1
