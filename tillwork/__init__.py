"""E-commerce event analytics on Spark: daily ingestion, KPI marts, reports and analyses."""
