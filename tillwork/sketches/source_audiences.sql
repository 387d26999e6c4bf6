SELECT traffic_source, list(user_pseudo_id) FROM raw_events
WHERE traffic_source IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY ALL
