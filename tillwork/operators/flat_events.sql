SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS session_id,
       [p.value.string_value FOR p IN event_params IF p.key = 'session_engaged'][1]
           AS session_engaged,
       e.traffic_source.source AS traffic_source, e.traffic_source.medium AS traffic_medium,
       unnest(ecommerce), device.category AS device_category, device.operating_system, geo.country
FROM shop_events e
