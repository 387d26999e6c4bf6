SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
               THEN try_cast(payload AS JSON) END AS doc
FROM event_feed
