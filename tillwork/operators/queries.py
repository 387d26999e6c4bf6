"""Standalone queries that run a single scan or row-level rule against a data directory.

Use them to trace a metric back to its source rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import inputs
from tillwork.functions import events as event_rules
from tillwork.functions import items as item_rules
from tillwork.functions import numbers
from tillwork.functions.days import DEFAULT_RANGE
from tillwork.functions.events import PURCHASE, SESSION_START
from tillwork.operators import calendar, events, items
from tillwork.operators.events import EVENT_KEY, MONEY_COLUMNS
from tillwork.sources import tables


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table with its declared schema."""
    return inputs.raw_events(spark, data_dir)


def scan_day(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_RANGE.end
) -> DataFrame:
    """Return the keys and arrival times of source events for one ``yyyyMMdd`` date."""
    source = inputs.shop_events(spark, data_dir)
    return tables.filter_by_dates(source, [day]).select(*EVENT_KEY, "arrived_at")


def scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and arrival times of source events in the default date range."""
    source = inputs.shop_events(spark, data_dir)
    return tables.filter_by_date_range(source, DEFAULT_RANGE).select(
        *EVENT_KEY, "arrived_at"
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine from the earliest to the latest date in the landing table."""
    return calendar.spanned_days(inputs.raw_events(spark, data_dir))


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the struct fields of source events into top-level columns."""
    return events.flatten_structs(inputs.shop_events(spark, data_dir))


def event_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each source event's session id and engagement flag. Fails if either is duplicated."""
    source = events.with_session_params(inputs.shop_events(spark, data_dir))
    return source.select(*EVENT_KEY, "session_id", "session_engaged")


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source event's arrival time with the ingestion timestamp of this load."""
    source = inputs.shop_events(spark, data_dir)
    return events.stamp_ingestion(source.select(*EVENT_KEY, "arrived_at"))


def select_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the landing table columns that reports may use."""
    return events.select_staging_columns(inputs.raw_events(spark, data_dir))


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw event's engagement flag to a boolean."""
    is_engaged = event_rules.flag_to_boolean("session_engaged").alias("session_engaged")
    return inputs.raw_events(spark, data_dir).select(*EVENT_KEY, is_engaged)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's transaction id, replacing the sentinel value with null."""
    transaction_id = event_rules.sentinel_to_null("transaction_id").alias(
        "transaction_id"
    )
    return inputs.raw_events(spark, data_dir).select(*EVENT_KEY, transaction_id)


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's four monetary amounts, filling nulls with 0."""
    amounts = (numbers.zero_fill(name).alias(name) for name in MONEY_COLUMNS)
    return inputs.raw_events(spark, data_dir).select(*EVENT_KEY, *amounts)


def order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's surrogate order key."""
    key = event_rules.order_key().alias("order_key")
    return inputs.raw_events(spark, data_dir).select(*EVENT_KEY, key)


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's shop-wide session key."""
    key = event_rules.session_key().alias("session_key")
    return inputs.raw_events(spark, data_dir).select(*EVENT_KEY, key)


def filter_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned purchase and session start events, the only event types the KPIs use."""
    return events.filter_event(
        inputs.read_cleaned_events(spark, data_dir), PURCHASE, SESSION_START
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode source events into one row per line item."""
    return items.explode_items(inputs.shop_events(spark, data_dir), *EVENT_KEY)


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items by raw category and the normalized category used in reports."""
    reported_category = item_rules.normalize_category().alias("reported_category")
    line_items = explode_items(spark, data_dir)
    return line_items.groupBy("item_category", reported_category).agg(
        F.count("*").alias("line_count")
    )


def filter_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase line items that count as sales."""
    return items.filter_valid_items(
        events.filter_event(explode_items(spark, data_dir), PURCHASE)
    )
