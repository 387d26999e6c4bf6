SELECT device_category, DATE '2021-01-17' + ahead::INT AS event_date,
       sum(if(day = ahead, paid, 0)) AS actual_revenue,
       sum(if(day BETWEEN -27 AND 0, paid, 0)) / 28 AS baseline_revenue
FROM (SELECT device_category, unnest(range(1, 15)) AS ahead,
             strptime(event_date, '%Y%m%d')::DATE - DATE '2021-01-17' AS day,
             if(event_name = 'purchase', coalesce(purchase_revenue, 0), 0) AS paid
      FROM (${flat_events}))
GROUP BY device_category, ahead HAVING min(day) <= 0
