"""Queries that run each streaming job by replaying a table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import inputs
from tillwork.functions.days import parse_day
from tillwork.functions.events import flag_to_boolean, when_purchase
from tillwork.functions.numbers import total
from tillwork.sources.scratch import create_scratch_dir
from tillwork.streaming.behaviour import CheckoutOutcomesJob, SessionAggregationJob
from tillwork.streaming.job import StreamJob
from tillwork.streaming.loading import (
    DailyCloseJob,
    PurchaseDeduplicationJob,
    FeedWindowMetricsJob,
    EventIngestionJob,
)
from tillwork.streaming.metrics import DailyMetricsJob, TopProductsJob
from tillwork.streaming.replay import replay


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and summarize the landing table by date and event name."""
    raw_events = _replay_job(EventIngestionJob, spark, data_dir)
    return raw_events.groupBy("event_date", "event_name").agg(
        F.count("*").alias("row_count"),
        F.count("session_id").alias("rows_with_session"),
        F.count_if(flag_to_boolean("session_engaged")).alias("engaged_rows"),
        total("purchase_revenue").alias("revenue"),
    )


def stream_close_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts and revenue for accepted and late-arriving events."""
    events = _replay_job(DailyCloseJob, spark, data_dir)
    filters = {status: F.col("book") == status for status in ("accepted", "late")}
    revenue = when_purchase("ecommerce.purchase_revenue")
    return events.groupBy(parse_day().alias("event_date")).agg(
        *(F.count_if(cond).alias(f"{status}_rows") for status, cond in filters.items()),
        *(
            total(F.when(cond, revenue)).alias(f"{status}_revenue")
            for status, cond in filters.items()
        ),
    )


def stream_dedup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated purchases."""
    return _replay_job(PurchaseDeduplicationJob, spark, data_dir)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions table built by the streaming job."""
    return _replay_job(SessionAggregationJob, spark, data_dir)


def stream_checkout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout with its outcome: completed or abandoned."""
    return _replay_job(CheckoutOutcomesJob, spark, data_dir)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming leaderboard of the top 20 products by revenue."""
    return _replay_job(TopProductsJob, spark, data_dir)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs computed by the streaming job."""
    return _replay_job(DailyMetricsJob, spark, data_dir, "raw_events")


def stream_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday feed volume, malformed lines, purchases and revenue per sliding window."""
    return _replay_job(FeedWindowMetricsJob, spark, data_dir, "event_feed")


def _replay_job(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_events",
) -> DataFrame:
    return replay(
        job_cls(spark, create_scratch_dir(spark)), inputs.table_path(data_dir, table)
    )
