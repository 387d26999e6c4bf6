"""Ingest exported JSON lines and quarantine invalid records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import schemas
from tillwork.functions.days import format_day, try_parse_day, utc_day
from tillwork.functions.events import has_duplicate_session_param
from tillwork.functions.numbers import zero_fill
from tillwork.operators.calendar import collect_event_dates
from tillwork.operators.events import flatten_events
from tillwork.plans.concurrency import run_concurrently
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.feed import PARSER_SETTINGS, parse_feed
from tillwork.sources.scratch import materialize
from tillwork.sources.settings import default_settings


@dataclass(frozen=True)
class FeedTables:
    """The landing and quarantine tables for a feed, stored under ``root``."""

    spark: SparkSession
    root: str

    @property
    def landing(self) -> DatePartitionedTable:
        """Valid records, flattened and partitioned by event date."""
        schema = f"{schemas.RAW_EVENTS_SCHEMA}, line_id BIGINT, item_count BIGINT"
        return DatePartitionedTable(self.spark, f"{self.root}/feed_events", schema)

    @property
    def quarantine(self) -> DatePartitionedTable:
        """Raw invalid records with a rejection reason. ``event_date`` is the UTC date received."""
        schema = f"{schemas.EVENT_FEED_SCHEMA}, reason STRING, event_date STRING"
        return DatePartitionedTable(self.spark, f"{self.root}/feed_quarantine", schema)


def quarantine_reason() -> Column:
    """Return the first validation failure for a parsed line, or null if it is valid."""
    return (
        F.when(F.col("malformed"), "malformed")
        .when(try_parse_day("event_date").isNull(), "bad_date")
        .when(F.isnull("event_timestamp"), "bad_timestamp")
        .when(F.isnull("event_name") | (F.col("event_name") == ""), "no_name")
        .when(has_duplicate_session_param(), "repeated_param")
    )


def ingest_feed(lines: DataFrame, tables: FeedTables) -> None:
    """Route each line to either the landing or quarantine table. Invalid lines never fail the job.

    Each line is parsed once. Lines whose id is already stored are skipped, so the job is idempotent
    and safe to run on overlapping batches.
    """
    with default_settings(tables.spark, PARSER_SETTINGS):
        parsed_df = parse_feed(lines).withColumn("reason", quarantine_reason())
        invalid_payload = F.when(F.isnotnull("reason"), F.col("payload"))
        parsed_df = materialize(parsed_df.withColumn("payload", invalid_payload))

    item_count = zero_fill(F.array_size("items")).cast("long")
    valid_df = parsed_df.filter("reason IS NULL").withColumn("item_count", item_count)
    invalid_df = parsed_df.filter("reason IS NOT NULL")
    outputs = {
        tables.landing: flatten_events(valid_df, also=["line_id", "item_count"]),
        tables.quarantine: invalid_df.withColumn(
            "event_date", format_day(utc_day("received_at"))
        ),
    }
    run_concurrently(
        tables.spark,
        list(outputs),
        lambda table: _append_new_lines(outputs[table], table),
    )


def _append_new_lines(df: DataFrame, table: DatePartitionedTable) -> None:
    table.append(df.join(table.read(collect_event_dates(df)), "line_id", "left_anti"))
