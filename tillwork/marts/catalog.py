"""Mart metadata used by the jobs."""

from dataclasses import dataclass

from tillwork import schemas


@dataclass(frozen=True)
class Mart:
    """A mart's name, title, schema, sort order and data quality expectations."""

    name: str
    title: str
    schema: str
    order: tuple[str, ...]
    revenue_column: str
    orders_column: str
    never_null: tuple[str, ...]
    rarely_null: tuple[str, ...]
    unique: tuple[str, ...] = ()


_KPI_MART_DEFAULTS = {
    "revenue_column": "gross_revenue",
    "orders_column": "total_orders",
    "never_null": ("gross_revenue", "total_orders"),
    "rarely_null": ("avg_order_value", "new_customers", "conversion_rate_pct"),
}

DAILY = Mart(
    name="daily_metrics",
    title="Daily Metrics",
    schema=schemas.DAILY_METRICS_SCHEMA,
    order=("event_date",),
    unique=("event_date",),
    **_KPI_MART_DEFAULTS,
)

WEEKLY = Mart(
    name="weekly_metrics",
    title="Weekly Metrics",
    schema=schemas.WEEKLY_METRICS_SCHEMA,
    order=("week_start_date", "year"),
    **_KPI_MART_DEFAULTS,
)

PRODUCTS = Mart(
    name="top_products",
    title="Top Products",
    schema=schemas.TOP_PRODUCTS_SCHEMA,
    order=("revenue_rank", "item_id", "item_name", "item_category"),
    revenue_column="total_revenue",
    orders_column="total_transactions",
    never_null=("total_revenue",),
    rarely_null=("total_quantity_sold",),
)

MARTS = (DAILY, WEEKLY, PRODUCTS)
