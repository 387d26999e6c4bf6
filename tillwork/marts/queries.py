"""Queries for individual KPIs and intermediate mart steps over a data directory. No output is saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import inputs
from tillwork.functions import numbers
from tillwork.functions.days import DEFAULT_RANGE, week_start
from tillwork.functions.events import PURCHASE, SESSION_START, USER
from tillwork.marts import blocks, kpis, products
from tillwork.marts.catalog import PRODUCTS
from tillwork.marts.kpis import WEEK_KEY, with_week_key
from tillwork.marts.products import PRODUCT_KEY
from tillwork.operators.events import filter_event
from tillwork.operators.items import sold_lines
from tillwork.operators.ranking import with_ranks
from tillwork.sources import reports
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import filter_by_date_range

_DAY_KEY = ["event_date"]


def weekly_metrics_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly KPIs with one row per ISO week, not split at the year boundary."""
    return kpis.weekly_metrics(
        inputs.read_cleaned_events(spark, data_dir), year_basis="iso"
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, refunds and net revenue per purchase date."""
    return blocks.revenue(_read_purchases(spark, data_dir), _DAY_KEY)


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per purchase date."""
    return blocks.orders(_read_purchases(spark, data_dir), _DAY_KEY)


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue per order for each purchase date."""
    return blocks.average_order_value(_read_purchases(spark, data_dir), _DAY_KEY)


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per purchase date."""
    return blocks.unique_customers(_read_purchases(spark, data_dir), _DAY_KEY)


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first purchase date."""
    return blocks.first_purchase(inputs.read_cleaned_events(spark, data_dir))


def join_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase by a known user to that user's first purchase date."""
    events = inputs.read_cleaned_events(spark, data_dir)
    purchases = blocks.filter_known_user_purchases(events).select(
        "event_date", USER, "order_key"
    )
    return blocks.join_first_purchase(purchases, events)


def daily_new_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning buyers per day."""
    return blocks.count_new_and_returning_buyers(
        inputs.read_cleaned_events(spark, data_dir), "event_date", F.col
    )


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions for each day that has a session start."""
    session_starts = filter_event(
        inputs.read_cleaned_events(spark, data_dir), SESSION_START
    )
    return blocks.sessions(session_starts, _DAY_KEY)


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, sessions and orders per 100 sessions for each purchase date."""
    metric_dfs = (daily_orders(spark, data_dir), daily_sessions(spark, data_dir))
    rate = numbers.conversion_rate("total_orders", "total_sessions")
    return blocks.join_metrics("event_date", *metric_dfs).withColumn(
        "conversion_rate_pct", rate
    )


def join_daily_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the revenue, customer and session metrics on purchase date."""
    queries = (daily_revenue, unique_customers, daily_new_returning, daily_sessions)
    return blocks.join_metrics(
        "event_date", *(query(spark, data_dir) for query in queries)
    )


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, refunds and net revenue per week and calendar year."""
    return blocks.revenue(
        with_week_key(inputs.read_cleaned_events(spark, data_dir)), WEEK_KEY
    )


def weekly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per week and calendar year."""
    return blocks.orders(
        with_week_key(inputs.read_cleaned_events(spark, data_dir)), WEEK_KEY
    )


def weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per week and calendar year."""
    return blocks.sessions(
        with_week_key(inputs.read_cleaned_events(spark, data_dir)), WEEK_KEY
    )


def weekly_new_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning buyers per week, not split at the year boundary."""
    events = inputs.read_cleaned_events(spark, data_dir)
    return blocks.count_new_and_returning_buyers(events, "week_start_date", week_start)


def join_weekly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly revenue to full-week buyer counts, which repeat when a week spans two years."""
    metric_dfs = (
        weekly_revenue(spark, data_dir),
        weekly_new_returning(spark, data_dir),
    )
    return blocks.join_metrics("week_start_date", *metric_dfs)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, quantity, line count and mean price per product sold in the default range."""
    shop_events = filter_by_date_range(
        inputs.shop_events(spark, data_dir), DEFAULT_RANGE
    )
    return products.product_totals(sold_lines(shop_events))


def revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue."""
    totals = product_totals(spark, data_dir).select(*PRODUCT_KEY, "total_revenue")
    return with_ranks(materialize(totals), revenue_rank="total_revenue")


def quantity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by quantity sold."""
    totals = product_totals(spark, data_dir).select(*PRODUCT_KEY, "total_quantity_sold")
    return with_ranks(materialize(totals), quantity_rank="total_quantity_sold")


def order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product mart in its configured sort order, best seller first."""
    return products.top_products(inputs.shop_events(spark, data_dir)).orderBy(
        *PRODUCTS.order
    )


def order_by_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product mart sorted by item id, as in its report."""
    return reports.order_by_first_column(
        products.top_products(inputs.shop_events(spark, data_dir))
    )


def format_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mart with dates formatted for reports."""
    return reports.format_report_dates(
        kpis.weekly_metrics(inputs.read_cleaned_events(spark, data_dir))
    )


def blank_report_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart formatted as report strings, with nulls left blank."""
    return reports.format_report_cells(
        kpis.daily_metrics(inputs.read_cleaned_events(spark, data_dir))
    )


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_event(inputs.read_cleaned_events(spark, data_dir), PURCHASE)
