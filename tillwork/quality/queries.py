"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import inputs
from tillwork.functions.events import PURCHASE
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.quality import drift, gate, loads, tracking


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order keys duplicated across purchase rows, each of which counts toward revenue."""
    purchases = filter_event(inputs.read_cleaned_events(spark, data_dir), PURCHASE)
    return gate.check_unique(filter_not_null(purchases, "order_key"), ["order_key"])


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the landing table and check that it is not empty."""
    return gate.check_row_count(inputs.raw_events(spark, data_dir))


def plan_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each requested date range would ingest and skip."""
    return loads.plan_load_requests(
        inputs.load_requests(spark, data_dir),
        inputs.raw_events(spark, data_dir),
        inputs.shop_events(spark, data_dir),
    )


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the landing table as date ranges to backfill."""
    return loads.missing_day_ranges(inputs.raw_events(spark, data_dir))


def check_daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's row count against a trailing 7-day baseline."""
    return loads.check_daily_row_counts(inputs.raw_events(spark, data_dir))


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day was loaded by the next morning's deadline."""
    return loads.load_freshness(inputs.raw_events(spark, data_dir))


def reconcile_source_and_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, surplus and unloaded events per day."""
    source = inputs.shop_events(spark, data_dir)
    raw = inputs.raw_events(spark, data_dir)
    return loads.reconcile_source_and_raw(source, raw)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays at the source and the late data a single morning load would miss."""
    return loads.arrival_delay_profile(inputs.shop_events(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and placeholders in the landing table's columns per event name."""
    return tracking.check_not_null(inputs.raw_events(spark, data_dir))


def check_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events in the landing table."""
    return tracking.check_unique_events(inputs.raw_events(spark, data_dir))


def event_param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of the dynamic event parameters."""
    return tracking.event_param_catalog(inputs.shop_events(spark, data_dir))


def purchase_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchased line items, showing which ones the product mart drops and why."""
    return tracking.purchase_item_lines(inputs.shop_events(spark, data_dir))


def audit_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between transaction IDs and surrogate order keys."""
    return tracking.audit_transaction_ids(inputs.read_cleaned_events(spark, data_dir))


def reconcile_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily revenue between the KPI marts and the product mart."""
    return tracking.reconcile_order_items(inputs.shop_events(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refund events to their original purchases."""
    return tracking.match_refunds(inputs.shop_events(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the JSON feed against the source schema for unknown fields and type mismatches."""
    return drift.feed_schema_drift(inputs.event_feed(spark, data_dir))
