WITH events AS (
    SELECT *, date_trunc('week', first_purchase_date)::DATE AS cohort_week FROM (${kpi_events})
),
purchases AS (SELECT * FROM events WHERE buyer IS NOT NULL),
weeks AS (
    SELECT cohort_week, count(DISTINCT buyer) AS cohort_size,
           unnest(generate_series(cohort_week, (SELECT max(event_date) FROM events),
                                  INTERVAL 7 DAY))::DATE AS week_start_date
    FROM purchases
    GROUP BY cohort_week
)
SELECT cohort_week, (week_start_date - cohort_week) // 7 AS weeks_since, cohort_size,
       count(DISTINCT buyer) AS active_buyers, 100 * active_buyers / cohort_size AS retention_pct,
       coalesce(sum(paid), 0) AS revenue,
       sum(sum(paid)) OVER (PARTITION BY cohort_week ORDER BY week_start_date) / cohort_size
           AS running_revenue_per_buyer
FROM weeks LEFT JOIN purchases USING (cohort_week, week_start_date)
GROUP BY cohort_week, week_start_date, cohort_size
