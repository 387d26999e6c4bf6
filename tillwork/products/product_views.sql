SELECT DISTINCT * FROM (
    SELECT user_pseudo_id,
           [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1],
           event_timestamp, unnest(items).item_id
    FROM shop_events WHERE event_name = 'view_item')
WHERE COLUMNS(*) IS NOT NULL
