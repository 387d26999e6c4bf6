SELECT DISTINCT user_pseudo_id, first_purchase_date FROM (${kpi_events}) WHERE buyer IS NOT NULL
