WITH events AS (
    SELECT event_name, event_timestamp, user_pseudo_id,
           [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS session_id,
           user_pseudo_id || '_' || session_id AS session,
           lower(trim([p.value.string_value FOR p IN event_params
                       IF p.key = 'search_term'][1], ' '))
               AS search_term
    FROM shop_events
)
SELECT s.search_term,
       count(DISTINCT (s.user_pseudo_id, s.session_id, s.event_timestamp)) AS search_count,
       count(DISTINCT s.session) AS session_count, count(DISTINCT p.session) AS converted_sessions,
       100 * converted_sessions / nullif(session_count, 0) AS conversion_rate_pct
FROM events s
LEFT JOIN (SELECT * FROM events WHERE event_name = 'purchase') p
    ON p.session = s.session AND p.event_timestamp >= s.event_timestamp
WHERE s.event_name = 'view_search_results' AND s.search_term <> ''
GROUP BY s.search_term
