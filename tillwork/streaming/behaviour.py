"""Streaming tables of visitor behaviour, updated as out-of-order events arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwork.functions.days import HOUR, format_day
from tillwork.functions.events import (
    FUNNEL_STEPS,
    PURCHASE,
    USER,
    is_event,
    when_purchase,
    session_id,
    step_number,
)
from tillwork.functions.numbers import floor_div, total, zero_fill
from tillwork.operators.calendar import collect_event_dates
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.joins import null_safe_join
from tillwork.operators.ordered import last_non_null, event_time_window
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.versioned import KeyedTable
from tillwork.streaming.job import StreamJob, with_cached_batch, create_update_writer


class SessionAggregationJob(StreamJob):
    """Maintains each session's start and end time, event count, furthest funnel step and revenue."""

    used_columns = (USER, "event_timestamp", "event_name", "event_params", "ecommerce")

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = stream_df.withColumn("session_id", session_id())
        valid_df = filter_not_null(events_df, USER, "session_id", "event_timestamp")
        sessions_df = valid_df.groupBy(USER, "session_id").agg(
            F.min("event_timestamp").alias("start_micros"),
            F.max("event_timestamp").alias("end_micros"),
            F.count("*").alias("event_count"),
            zero_fill(F.max(step_number(FUNNEL_STEPS))).alias("furthest_step"),
            total(when_purchase("ecommerce.purchase_revenue")).alias("revenue"),
        )
        return {"sessions": create_update_writer(sessions_df, self._table().upsert)}

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        schema = """user_pseudo_id STRING, session_id BIGINT, start_micros BIGINT,
                    end_micros BIGINT, event_count BIGINT, furthest_step BIGINT, revenue DOUBLE"""
        return self.keyed_table("sessions", schema, USER, "session_id")


class CheckoutOutcomesJob(StreamJob):
    """Matches each checkout with its user's first purchase within the next hour.

    A checkout is ``abandoned`` until a matching purchase arrives, however late. A stream-stream
    join would pair every checkout of a hot key with each of its purchases. Instead, both go to a
    date-partitioned log, and each batch recomputes only the (user, hour) buckets it can affect.
    """

    used_columns = (USER, "event_timestamp", "event_name")

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = filter_event(stream_df, "begin_checkout", PURCHASE)
        log_entries_df = filter_not_null(events_df, USER, "event_timestamp").select(
            USER,
            "event_timestamp",
            is_event(PURCHASE).alias("is_purchase"),
            floor_div("event_timestamp", HOUR).alias("hour"),
        )
        return {
            "checkout_outcomes": log_entries_df.writeStream.foreachBatch(
                with_cached_batch(self._apply)
            )
        }

    def read(self) -> DataFrame:
        return self._table().read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A retried batch is appended twice, which is safe because log entries are deduplicated below.
        event_log = self._log()
        event_log.append(batch_df.withColumn("event_date", _get_clamped_utc_date()))

        # An event affects checkouts in its own and the previous hour, which need a one-hour lookahead.
        offsets_df = batch_df.select(
            USER, "hour", F.explode(F.lit([-1, 0, 1])).alias("offset")
        )
        adjacent_df = offsets_df.withColumn("hour", F.col("hour") + F.col("offset"))
        user_hours_df = adjacent_df.groupBy(USER, "hour").agg(
            (F.min("offset") <= 0).alias("affected")
        )
        log_df = event_log.read(
            collect_event_dates(
                adjacent_df.select(_get_clamped_utc_date().alias("event_date"))
            )
        )
        events_df = null_safe_join(log_df, user_hours_df, [USER, "hour"]).distinct()

        purchase_timestamp = F.when(F.col("is_purchase"), F.col("event_timestamp"))
        reverse_window = event_time_window(USER, ties=["is_purchase"], backwards=True)
        next_purchase_df = reverse_window.with_preceding(
            events_df, next_purchase=last_non_null(purchase_timestamp)
        )
        is_within_hour = F.try_subtract("next_purchase", "event_timestamp") <= HOUR
        outcomes_df = next_purchase_df.filter("affected AND NOT is_purchase").select(
            USER,
            F.col("event_timestamp").alias("checkout_micros"),
            F.when(is_within_hour, F.col("next_purchase")).alias("purchase_micros"),
            F.when(is_within_hour, "completed").otherwise("abandoned").alias("outcome"),
        )
        self._table().upsert(outcomes_df, batch_id)

    def _log(self) -> DatePartitionedTable:
        schema = """user_pseudo_id STRING, event_timestamp BIGINT, is_purchase BOOLEAN,
                    hour BIGINT, event_date STRING"""
        return DatePartitionedTable(self.spark, f"{self.root}/checkout_log", schema)

    def _table(self) -> KeyedTable:
        schema = f"{USER} STRING, checkout_micros BIGINT, purchase_micros BIGINT, outcome STRING"
        return self.keyed_table("checkout_outcomes", schema, USER, "checkout_micros")


def _get_clamped_utc_date() -> Column:
    """Return the UTC date of the ``hour`` column, clamped to the years 1970 through 2099."""
    max_epoch_day = F.unix_date(F.expr("DATE '2099-12-31'"))
    epoch_day = F.least(F.greatest(floor_div("hour", 24), F.lit(0)), max_epoch_day)
    return format_day(F.date_from_unix_date(epoch_day))
