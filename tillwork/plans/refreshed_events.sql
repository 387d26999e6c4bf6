SELECT * FROM raw_events
UNION ALL BY NAME
SELECT * FROM (${flat_events})
WHERE event_date BETWEEN '20201101' AND '20210131'
  AND event_date NOT IN (SELECT event_date FROM raw_events)
