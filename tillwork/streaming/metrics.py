"""Streaming versions of the daily and product marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwork import schemas
from tillwork.functions.events import (
    PURCHASE,
    SESSION_START,
    USER,
    is_event,
    session_key,
)
from tillwork.functions.numbers import exact, round_amount, zero_fill
from tillwork.operators.events import EVENT_KEY, filter_event, stage_events
from tillwork.operators.items import sold_lines
from tillwork.operators.joins import union_all
from tillwork.operators.ranking import top_n_with_ties
from tillwork.sources.versioned import KeyedTable, VersionedTable
from tillwork.streaming.job import (
    StreamJob,
    with_cached_batch,
    is_new_key,
    create_update_writer,
    with_batch_time,
)

_PRODUCT_TOTALS_SCHEMA = "item_id STRING, total_revenue DOUBLE, total_quantity_sold BIGINT, total_transactions BIGINT"


class DailyMetricsJob(StreamJob):
    """Maintains exact daily revenue, orders, customers and sessions from a stream of raw events.

    Spark does not support distinct counts on streams, so the state store tracks every order,
    session and buyer-day key, and each micro-batch adds only new keys to the stored daily counts.
    The cost of a batch does not depend on the length of the history.
    """

    input_schema = schemas.RAW_EVENTS_SCHEMA
    used_columns = (*EVENT_KEY, "session_id", "purchase_revenue", "refund_value")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = filter_event(stage_events(stream), PURCHASE, SESSION_START)
        day = F.col("event_date")
        is_purchase = is_event(PURCHASE)
        has_buyer = is_purchase & F.isnotnull(USER)
        keys = F.array(
            _build_state_key(is_purchase, "money", day, F.lit(None)),
            _build_state_key(is_purchase, "order", day, F.col("order_key")),
            _build_state_key(~is_purchase, "session", day, session_key()),
            _build_state_key(has_buyer, "buyer_day", day, F.col(USER)),
            _build_state_key(has_buyer, "buyer", F.lit(None), F.col(USER)),
        )
        keyed = (
            with_batch_time(events)
            .select("*", F.inline(keys))
            .filter("kind IS NOT NULL")
        )
        state = keyed.groupBy("kind", "day", "id").agg(
            is_new_key().alias("is_new"),
            F.sum(_when_kind("money", exact("purchase_revenue"))).alias("gross"),
            F.sum(_when_kind("money", exact("refund_value"))).alias("refund"),
            F.collect_set(_when_kind("buyer", day)).alias("purchase_days"),
        )
        changes = state.filter("is_new OR kind IN ('money', 'buyer')")
        return {
            "daily_metrics": create_update_writer(
                changes, with_cached_batch(self._apply)
            )
        }

    def read(self) -> DataFrame:
        """Return days with at least one purchase. Session-only days are stored but filtered out."""
        return self._table().read().filter("gross_revenue IS NOT NULL")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        table = self._table()
        existing = table.read(batch_id - 1).select(
            "event_date", F.struct("*").alias("old")
        )

        def increment(total_col: str, delta_col: str) -> Column:
            return zero_fill(f"old.{total_col}") + zero_fill(delta_col)

        buyers = increment("unique_customers", "buyers")
        has_sessions = F.coalesce("old.total_sessions", "sessions").isNotNull()
        net_revenue = round_amount(F.col("gross") - F.col("refund"))
        updated_days = (
            _aggregate_daily_changes(changes)
            .join(existing, "event_date", "left")
            .select(
                "event_date",
                F.coalesce(round_amount("gross"), "old.gross_revenue").alias(
                    "gross_revenue"
                ),
                F.coalesce(net_revenue, "old.net_revenue").alias("net_revenue"),
                increment("total_orders", "orders").alias("total_orders"),
                buyers.alias("unique_customers"),
                F.when(buyers > 0, increment("new_customers", "new_buyers")).alias(
                    "new_customers"
                ),
                F.when(has_sessions, increment("total_sessions", "sessions")).alias(
                    "total_sessions"
                ),
            )
        )
        table.upsert(updated_days, batch_id)

    def _table(self) -> KeyedTable:
        schema = """event_date DATE, gross_revenue DOUBLE, net_revenue DOUBLE, total_orders BIGINT,
                    unique_customers BIGINT, new_customers BIGINT, total_sessions BIGINT"""
        return self.keyed_table("daily_metrics", schema, "event_date")


class TopProductsJob(StreamJob):
    """Maintains running totals for all products and a leaderboard of the top 20 by revenue.

    Revenue never decreases, so only the previous leaders and the products updated in the current
    batch need to be ranked.
    """

    used_columns = ("event_name", "items")
    places = 20

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        totals = (
            sold_lines(stream)
            .groupBy("item_id")
            .agg(
                round_amount(F.sum(exact("item_revenue"))).alias("total_revenue"),
                F.sum("quantity").alias("total_quantity_sold"),
                F.count("*").alias("total_transactions"),
            )
        )
        return {"top_products": create_update_writer(totals, self._apply)}

    def read(self) -> DataFrame:
        """Return the current leaderboard."""
        return self._leaderboard().read()

    def totals(self) -> KeyedTable:
        """Return the table of running totals for all products."""
        return self.keyed_table("product_totals", _PRODUCT_TOTALS_SCHEMA, "item_id")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        totals = self.totals()
        leaderboard = self._leaderboard()
        totals.upsert(changes, batch_id)
        updated = totals.versions.read(batch_id)
        previous_leaders = leaderboard.read(batch_id - 1).drop("revenue_rank")
        candidates = updated.unionByName(
            previous_leaders.join(updated, "item_id", "left_anti")
        )
        leaderboard.write(
            top_n_with_ties(candidates, "total_revenue", self.places, "revenue_rank"),
            batch_id,
        )

    def _leaderboard(self) -> VersionedTable:
        schema = f"{_PRODUCT_TOTALS_SCHEMA}, revenue_rank BIGINT"
        return VersionedTable(self.spark, f"{self.root}/leaderboard", schema)


def _build_state_key(
    condition: Column, kind: str, day: Column, entity_id: Column
) -> Column:
    key = F.struct(F.lit(kind).alias("kind"), day.alias("day"), entity_id.alias("id"))
    return F.when(condition, key)


def _when_kind(kind: str, value: Column) -> Column:
    return F.when(F.col("kind") == kind, value)


def _aggregate_daily_changes(changes: DataFrame) -> DataFrame:
    """Return cumulative revenue and refunds, plus count deltas, for each day affected by a batch.

    If a buyer's first purchase date moves earlier, the new-buyer count is decremented on the old
    date and incremented on the new one.
    """
    buyers = (
        changes.filter("kind IN ('buyer', 'buyer_day')")
        .groupBy("id")
        .agg(
            F.flatten(F.collect_list("purchase_days")).alias("days"),
            F.collect_list("day").alias("added"),
        )
    )
    new_first_day = F.array_min("days")
    old_first_day = F.array_min(F.array_except("days", "added"))
    deltas = F.stack(F.lit(2), new_first_day, F.lit(1), old_first_day, F.lit(-1))
    adjustments = buyers.filter(~new_first_day.eqNullSafe(old_first_day)).select(
        deltas.alias("day", "shift")
    )
    has_id = F.isnotnull("id").cast("long")
    return (
        union_all([changes, adjustments])
        .filter("day IS NOT NULL")
        .groupBy(F.col("day").alias("event_date"))
        .agg(
            F.max("gross").alias("gross"),
            F.max("refund").alias("refund"),
            F.sum(_when_kind("order", has_id)).alias("orders"),
            F.sum(_when_kind("session", has_id)).alias("sessions"),
            F.sum(_when_kind("buyer_day", has_id)).alias("buyers"),
            F.sum("shift").alias("new_buyers"),
        )
    )
