WITH events AS (${kpi_events}),
buyers AS (
    SELECT user_pseudo_id, (SELECT max(event_date) FROM events) - max(event_date) AS recency_days,
           count(DISTINCT event_timestamp) AS frequency, sum(gross) AS spend
    FROM events
    WHERE buyer IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, recency_days, frequency, spend::DOUBLE AS monetary,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM buyers
