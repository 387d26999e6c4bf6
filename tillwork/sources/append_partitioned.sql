SELECT event_date, count(*) AS row_count FROM shop_events GROUP BY ALL
