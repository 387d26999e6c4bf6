"""Declared schemas of the input tables and the marts, as Spark DDL.

Tables are always read with an explicit schema, so that ``yyyyMMdd`` partition values stay strings
and unused nested fields are never decoded.
"""

EVENT_SCHEMA = """
    event_date STRING, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING,
    event_params ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT>>>,
    traffic_source STRUCT<source: STRING, medium: STRING>,
    ecommerce STRUCT<transaction_id: STRING, purchase_revenue: DOUBLE, refund_value: DOUBLE,
                     tax_value: DOUBLE, shipping_value: DOUBLE>,
    device STRUCT<category: STRING, operating_system: STRING>,
    geo STRUCT<country: STRING>,
    items ARRAY<STRUCT<item_id: STRING, item_name: STRING, item_category: STRING,
                       price: DOUBLE, quantity: BIGINT, item_revenue: DOUBLE>>
"""

SHOP_EVENTS_SCHEMA = f"{EVENT_SCHEMA}, arrived_at TIMESTAMP"

RAW_EVENTS_SCHEMA = """
    event_date STRING, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING,
    session_id BIGINT, session_engaged STRING, traffic_source STRING, traffic_medium STRING,
    transaction_id STRING, purchase_revenue DOUBLE, refund_value DOUBLE, tax_value DOUBLE,
    shipping_value DOUBLE, device_category STRING, operating_system STRING, country STRING,
    ingested_at TIMESTAMP
"""

EVENT_FEED_SCHEMA = (
    "line_id BIGINT, file_name STRING, received_at TIMESTAMP, payload STRING"
)

LOAD_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, start_date STRING, end_date STRING"
)

VARIANTS_SCHEMA = (
    "variant_id BIGINT, experiment STRING, variant STRING, is_control BOOLEAN"
)

EXPOSURES_SCHEMA = (
    "exposure_id BIGINT, user_pseudo_id STRING, variant_id BIGINT, exposed_at TIMESTAMP"
)

_KPI_FIELDS = """
    gross_revenue DOUBLE, refund_amount DOUBLE, net_revenue DOUBLE, total_orders BIGINT,
    avg_order_value DOUBLE, unique_customers BIGINT, new_customers BIGINT,
    returning_customers BIGINT, total_sessions BIGINT, conversion_rate_pct DOUBLE
"""

DAILY_METRICS_SCHEMA = f"event_date DATE, {_KPI_FIELDS}"

WEEKLY_METRICS_SCHEMA = f"week_start_date DATE, week_end_date DATE, iso_week_number BIGINT, year BIGINT, {_KPI_FIELDS}"

TOP_PRODUCTS_SCHEMA = """
    item_id STRING, item_name STRING, item_category STRING, total_revenue DOUBLE,
    total_quantity_sold BIGINT, total_transactions BIGINT, avg_price DOUBLE,
    revenue_rank BIGINT, quantity_rank BIGINT
"""
