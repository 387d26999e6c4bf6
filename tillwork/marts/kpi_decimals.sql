-- A select list that gives the money and ratios of a KPI mart their two decimals.
* REPLACE (gross_revenue::DECIMAL(28, 2) AS gross_revenue,
           refund_amount::DECIMAL(28, 2) AS refund_amount,
           net_revenue::DECIMAL(28, 2) AS net_revenue,
           avg_order_value::DECIMAL(28, 2) AS avg_order_value,
           conversion_rate_pct::DECIMAL(28, 2) AS conversion_rate_pct)
