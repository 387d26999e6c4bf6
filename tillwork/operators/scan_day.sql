SELECT event_date, event_timestamp, event_name, user_pseudo_id, arrived_at
FROM shop_events
WHERE event_date = '20210131'
