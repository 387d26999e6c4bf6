SELECT t.*, o.event_timestamp AS ordered_at
FROM (SELECT DISTINCT user_pseudo_id, event_timestamp,
             coalesce(traffic_medium, '(not set)') AS medium
      FROM raw_events
      WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL
        AND event_timestamp IS NOT NULL) t
ASOF LEFT JOIN (SELECT * FROM raw_events WHERE event_name = 'purchase') o
    ON t.user_pseudo_id = o.user_pseudo_id AND t.event_timestamp <= o.event_timestamp
