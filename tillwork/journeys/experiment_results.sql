WITH exposures AS (
    SELECT user_pseudo_id, event_timestamp,
           unnest([p.value.string_value FOR p IN event_params IF p.key = 'experiment']) AS shown
    FROM shop_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
),
people AS (
    SELECT regexp_replace(shown, '_[^_]*$', '') AS experiment,
           if(count(DISTINCT shown) = 1, min(shown), NULL) AS variant,
           count(p.event_timestamp) > 0 AS converted
    FROM exposures e
    LEFT JOIN (SELECT * FROM shop_events WHERE event_name = 'purchase') p
        ON p.user_pseudo_id = e.user_pseudo_id AND p.event_timestamp >= e.event_timestamp
    WHERE shown <> ''
    GROUP BY e.user_pseudo_id, experiment
),
variants AS (
    SELECT experiment, variant, count(*) AS users, count(*) FILTER (converted) AS buyers
    FROM people
    GROUP BY ALL
),
compared AS (
    SELECT *, first(users) OVER arms AS control_users, first(buyers) OVER arms AS control_buyers,
           if(variant <> first(variant) OVER arms, buyers / users - control_buyers / control_users,
              NULL) AS difference,
           (buyers + control_buyers) / (users + control_users) AS pooled
    FROM variants
    WINDOW arms AS (PARTITION BY experiment ORDER BY variant NULLS LAST)
)
SELECT experiment, variant, users, buyers, 100 * buyers / users AS conversion_rate_pct,
       100 * difference AS lift_points,
       difference / nullif(sqrt(pooled * (1 - pooled) * (1 / users + 1 / control_users)), 0)
           AS z_score
FROM compared
