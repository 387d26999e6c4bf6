WITH events AS (
    SELECT user_pseudo_id, event_timestamp, event_name, ecommerce.purchase_revenue,
           [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS session_id,
           [p.value.string_value FOR p IN event_params IF p.key = 'session_engaged'][1] AS flag,
           regexp_extract([p.value.string_value FOR p IN event_params
                           IF p.key = 'page_location'][1], '^[^?#]*') AS page
    FROM shop_events
),
sessions AS (
    SELECT first(page ORDER BY event_timestamp, page)
               FILTER (event_name = 'page_view' AND page IS NOT NULL
                       AND event_timestamp IS NOT NULL) AS landing_page,
           bool_or(flag = '1') AS engaged, bool_or(event_name = 'purchase') AS converted,
           sum(purchase_revenue) FILTER (event_name = 'purchase') AS revenue
    FROM events
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_pseudo_id, session_id
)
SELECT landing_page, count(*) AS session_count, count(*) FILTER (engaged) AS engaged_sessions,
       count(*) FILTER (converted) AS converted_sessions, coalesce(sum(revenue), 0) AS revenue
FROM sessions
WHERE landing_page IS NOT NULL
GROUP BY landing_page
