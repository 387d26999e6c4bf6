SELECT month, list(value ORDER BY value)
FROM (SELECT min(month_start) AS month, sum(gross)::VARCHAR::DOUBLE AS value
      FROM (${kpi_events}) WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY ROLLUP (month) HAVING count(*) > 0
