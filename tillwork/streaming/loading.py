"""Streaming jobs for event ingestion and feed monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwork import schemas
from tillwork.functions.days import LOAD_HOUR, parse_day, utc_micros
from tillwork.functions.events import (
    PURCHASE,
    is_event,
    when_purchase,
    order_key,
    sentinel_to_null,
)
from tillwork.functions.numbers import total, zero_fill
from tillwork.operators.events import (
    EVENT_KEY,
    filter_event,
    flatten_events,
    filter_not_null,
)
from tillwork.operators.joins import union_all
from tillwork.sources.feed import parse_feed
from tillwork.sources.versioned import KeyedTable
from tillwork.streaming.job import (
    StreamJob,
    is_new_key,
    create_update_writer,
    with_batch_time,
)


class EventIngestionJob(StreamJob):
    """Flattens source files into a landing table partitioned by day.

    Progress is tracked per file rather than per day, so late rows are still appended to existing
    partitions. Batch jobs with the same root can read the table, but their writes are rejected.
    """

    used_columns = (
        *EVENT_KEY,
        "event_params",
        "traffic_source",
        "ecommerce",
        "device",
        "geo",
    )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"raw_events": self.day_appender(flatten_events(stream), "raw_events")}

    def read(self) -> DataFrame:
        return self.appended("raw_events", schemas.RAW_EVENTS_SCHEMA)


class DailyCloseJob(StreamJob):
    """Routes events to an accepted or late table, with a cutoff 48 hours after the scheduled load.

    The cutoff applies to each row's arrival time, so results do not depend on when the job runs.
    """

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = F.unix_micros("arrived_at") <= utc_micros(
            parse_day(), 3, LOAD_HOUR
        )
        return {
            "accepted": self.day_appender(stream.filter(is_on_time), "accepted"),
            "late": self.appender(stream.filter(~is_on_time.eqNullSafe(True)), "late"),
        }

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``book`` set to ``accepted`` or ``late``."""
        return union_all(
            self.appended(table, self.input_schema).withColumn("book", F.lit(table))
            for table in ("accepted", "late")
        )


class PurchaseDeduplicationJob(StreamJob):
    """Deduplicates purchases, regardless of how often or how late they are redelivered."""

    used_columns = (*EVENT_KEY, "ecommerce")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        purchases = filter_event(stream, PURCHASE).select(
            order_key().alias("order_key"),
            parse_day().alias("event_date"),
            sentinel_to_null("ecommerce.transaction_id").alias("transaction_id"),
            zero_fill("ecommerce.purchase_revenue").alias("purchase_revenue"),
        )
        grouped = with_batch_time(filter_not_null(purchases, "order_key")).groupBy(
            *purchases.columns
        )
        new_purchases = grouped.agg(is_new_key().alias("is_new")).filter("is_new")
        return {"purchases": create_update_writer(new_purchases, self._table().upsert)}

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        schema = "order_key STRING, event_date DATE, transaction_id STRING, purchase_revenue DOUBLE"
        return self.keyed_table("purchases", schema)


class FeedWindowMetricsJob(StreamJob):
    """Aggregates feed lines, malformed lines, purchases and revenue over sliding windows.

    Windows are one hour long and slide every 15 minutes.
    """

    input_schema = schemas.EVENT_FEED_SCHEMA

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        windows = (
            parse_feed(stream)
            .groupBy(F.window("received_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("line_count"),
                F.count_if("malformed").alias("malformed_count"),
                F.count_if(is_event(PURCHASE)).alias("purchase_count"),
                total(when_purchase("ecommerce.purchase_revenue")).alias("revenue"),
            )
        )
        windows = windows.withColumn("window_start", F.col("window.start"))
        return {"feed_windows": create_update_writer(windows, self._table().upsert)}

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        schema = """window_start TIMESTAMP, line_count BIGINT, malformed_count BIGINT,
                    purchase_count BIGINT, revenue DOUBLE"""
        return self.keyed_table("feed_windows", schema, "window_start")
