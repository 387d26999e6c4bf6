WITH steps AS (
    SELECT *, list_position(['page_view', 'view_item', 'add_to_cart', 'begin_checkout',
                             'add_payment_info', 'purchase'], event_name) AS step
    FROM (${session_steps})
    WHERE step > 0
    QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY session ORDER BY moment, step)
),
paths AS (
    SELECT string_agg(event_name, '>' ORDER BY moment, step) AS path, count(*) AS step_count
    FROM steps
    GROUP BY session
)
SELECT path, step_count, count(*) AS session_count,
       count(*) / sum(count(*)) OVER () AS session_share,
       rank() OVER (ORDER BY count(*) DESC) AS path_rank
FROM paths
GROUP BY path, step_count
