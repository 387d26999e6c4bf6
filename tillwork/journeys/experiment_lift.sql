WITH people AS (
    SELECT min(variant_id) AS variant_id,
           bool_or(EXISTS (
               SELECT 1 FROM shop_events p
               WHERE p.event_name = 'purchase' AND p.user_pseudo_id = e.user_pseudo_id
                 AND p.event_timestamp >= epoch_us(e.exposed_at)
           )) AS converted
    FROM experiment_exposures e
    JOIN experiment_variants USING (variant_id)
    WHERE user_pseudo_id IS NOT NULL AND exposed_at IS NOT NULL
    GROUP BY user_pseudo_id, experiment
    HAVING count(DISTINCT variant_id) = 1
),
arms AS (
    SELECT variant_id, experiment, variant, is_control, count(converted) AS users,
           count(*) FILTER (converted) AS buyers
    FROM experiment_variants
    LEFT JOIN people USING (variant_id)
    GROUP BY ALL
),
compared AS (
    SELECT *, count(*) FILTER (is_control) OVER trial AS controls,
           nullif(max(users) FILTER (is_control) OVER trial, 0) AS control_users,
           max(buyers) FILTER (is_control) OVER trial AS control_buyers,
           if(controls = 1 AND is_control IS NOT TRUE,
              buyers / nullif(users, 0) - control_buyers / control_users, NULL) AS difference,
           (buyers + control_buyers) / (users + control_users) AS pooled
    FROM arms
    WINDOW trial AS (PARTITION BY experiment)
)
SELECT variant_id, experiment, variant, is_control, users, buyers,
       100 * buyers / nullif(users, 0) AS conversion_rate_pct, 100 * difference AS lift_points,
       difference
           / nullif(sqrt(pooled * (1 - pooled) * (1 / nullif(users, 0) + 1 / control_users)), 0)
           AS z_score
FROM compared
