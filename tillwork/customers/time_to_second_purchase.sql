WITH events AS (${kpi_events}),
buyers AS (
    SELECT first_purchase_date, min(event_date) FILTER (event_date > first_purchase_date) AS again
    FROM events
    WHERE buyer IS NOT NULL
    GROUP BY buyer, first_purchase_date
),
durations AS (
    SELECT coalesce(again, (SELECT max(event_date) FROM events)) - first_purchase_date
               AS days_waited,
           count(again) AS returned, count(*) - count(again) AS censored
    FROM buyers
    GROUP BY 1
)
SELECT days_waited, at_risk, returned, censored,
       product(1 - returned / at_risk) OVER (ORDER BY days_waited) AS not_returned_share
FROM (SELECT *, sum(returned + censored) OVER (ORDER BY days_waited DESC)::BIGINT AS at_risk
      FROM durations)
