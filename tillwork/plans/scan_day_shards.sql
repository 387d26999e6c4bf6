SELECT event_date, event_name, count(*) AS row_count,
       coalesce(sum(len(event_params)), 0)::BIGINT AS param_count,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM shop_events
WHERE event_date BETWEEN '20201101' AND '20210131'
GROUP BY ALL
