WITH parsed AS (
    SELECT line_id, doc, doc ->> 'event_date' AS day, doc ->> 'event_name' AS name,
           [p FOR p IN json_extract(doc, '$.event_params[*]')
              IF (p ->> 'key') = 'ga_session_id'] AS ids,
           [p FOR p IN json_extract(doc, '$.event_params[*]')
              IF (p ->> 'key') = 'session_engaged'] AS flags,
           ids[1] -> '$.value.int_value' AS session,
           doc -> '$.ecommerce.purchase_revenue' AS revenue,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN NOT regexp_full_match(coalesce(day, ''), '[0-9]{8}')
                  OR try_cast(day[1:4] || '-' || day[5:6] || '-' || day[7:8] AS DATE) IS NULL
                THEN 'bad_date'
                WHEN coalesce(json_type(doc -> 'event_timestamp'), '') NOT LIKE '%BIGINT'
                THEN 'bad_timestamp'
                WHEN coalesce(name, '') = '' THEN 'no_name'
                WHEN len(ids) > 1 OR len(flags) > 1 THEN 'repeated_param'
                ELSE 'ok' END AS status
    FROM (${feed_documents})
)
SELECT line_id, status, day AS event_date,
       try_cast(doc -> 'event_timestamp' AS BIGINT) AS event_timestamp,
       name AS event_name, doc ->> 'user_pseudo_id' AS user_pseudo_id,
       if(json_type(session) LIKE '%BIGINT', try_cast(session AS BIGINT), NULL) AS session_id,
       doc ->> '$.geo.country' AS country,
       if(json_type(revenue) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(revenue AS DOUBLE), NULL)
           AS purchase_revenue,
       coalesce(json_array_length(doc -> 'items'), 0)::BIGINT AS item_count
FROM parsed
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM parsed WHERE status <> 'ok'
