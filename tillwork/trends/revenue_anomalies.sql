WITH entries AS (
    SELECT device_category, event_date, gross FROM (${kpi_events})
    UNION ALL
    SELECT device_category, unnest((SELECT list(event_date) FROM (${loaded_calendar}))), 0
    FROM (SELECT DISTINCT device_category FROM raw_events)
),
days AS (
    SELECT device_category, event_date, sum(gross)::DECIMAL(28, 6) AS sold,
           list_sort(list(sum(gross)::DECIMAL(28, 6)) OVER (
               PARTITION BY device_category ORDER BY event_date
               ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS history
    FROM entries
    GROUP BY device_category, event_date
),
usual AS (SELECT *, (history[14] + history[15]) * 0.5 AS middle FROM days WHERE len(history) = 28),
deviating AS (SELECT *, list_sort([abs(h - middle) FOR h IN history]) AS gaps FROM usual),
judged AS (SELECT *, (gaps[14] + gaps[15]) * 0.5 AS gap FROM deviating)
SELECT device_category, event_date, sold::DOUBLE AS revenue, middle::DOUBLE AS usual_revenue,
       gap::DOUBLE AS spread,
       CASE WHEN gap = 0 THEN 'normal' WHEN sold - middle > 3 * gap THEN 'spike'
            WHEN middle - sold > 3 * gap THEN 'drop' ELSE 'normal' END AS flag
FROM judged
