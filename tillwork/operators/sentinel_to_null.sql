SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       nullif(transaction_id, '(not set)') AS transaction_id
FROM raw_events
