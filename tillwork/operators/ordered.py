"""Skew-resistant running totals, lag values and as-of lookups.

A standard window sends all rows for a key to one task, and a shared fallback id can account for a
third of a table. This module splits each key's rows into ordered buckets, such as hours, and
processes each bucket independently. Values carried over from earlier buckets are computed from
per-bucket aggregates and joined back. The input is read twice but shuffled once, and the result is
identical to that of a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwork.functions.days import HOUR
from tillwork.functions.numbers import as_column, floor_div, zero_fill


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value``: its sum if ``adds_up``, otherwise its last non-null value."""

    value: Column
    adds_up: bool

    def running(self, values: Column, window: WindowSpec) -> Column:
        """Aggregate ``values`` over the window's preceding rows, excluding the current row."""
        agg_expr = F.sum(values) if self.adds_up else F.last(values, ignorenulls=True)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge the partial aggregates of an earlier and a later range of rows."""
        return (
            zero_fill(earlier) + zero_fill(later)
            if self.adds_up
            else F.coalesce(later, earlier)
        )


def running_sum(value: Column | str) -> WindowAggregate:
    """Build an aggregate for the running sum, which is 0 if there are no values."""
    return WindowAggregate(as_column(value), adds_up=True)


def last_non_null(value: Column | str) -> WindowAggregate:
    """Build an aggregate for the last non-null value, which is null if there is none."""
    return WindowAggregate(as_column(value), adds_up=False)


@dataclass(frozen=True)
class BucketedWindow:
    """A window partitioned by ``keys``, sorted by ``order`` and bucketed by ``slice_id``.

    ``order`` should be unique within a group, and ``slice_id`` must be non-decreasing in ``order``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_id: Column
    descending: bool = False

    @property
    def part(self) -> Column:
        """The (group, bucket) partition key. Input already partitioned by it is not reshuffled."""
        # A single struct key makes the join null-safe and lets it reuse the window's shuffle.
        return F.struct(*self.keys, self.slice_id.alias("_slice"))

    def with_preceding(self, df: DataFrame, **aggs: WindowAggregate) -> DataFrame:
        """Add one column per aggregate, computed over all preceding rows in the group."""
        bucketed = df.withColumn("_part", self.part)
        bucket_window = Window.partitionBy("_part").orderBy(
            *map(self._direction, self.order)
        )
        local_cols = {
            name: agg.running(agg.value, bucket_window) for name, agg in aggs.items()
        }
        merged_cols = {
            name: agg.merge(F.col(f"_{name}"), F.col(name))
            for name, agg in aggs.items()
        }
        joined = bucketed.withColumns(local_cols).join(
            self._passed_on(bucketed, aggs), "_part", "left"
        )
        # Extract the keys from the struct to avoid shuffling and sorting them as extra columns.
        key_cols = {key: F.col("_part")[key] for key in self.keys}
        return joined.withColumns({**key_cols, **merged_cols}).select(
            *df.columns, *aggs
        )

    def with_previous(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add the values of ``columns`` from the previous row in the group, like ``lag``."""
        values = F.struct(
            *(F.col(column).alias(name) for name, column in columns.items())
        )
        lagged = self.with_preceding(df, _previous=last_non_null(values))
        return lagged.select(*df.columns, "_previous.*")

    def _passed_on(
        self, bucketed: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Aggregate over the group's preceding buckets, omitting buckets with no carry-over."""

        def aggregate_bucket(agg: WindowAggregate) -> Column:
            if agg.adds_up:
                return F.sum(agg.value)
            sort_key = F.when(agg.value.isNotNull(), F.struct(*self.order))
            return (F.min_by if self.descending else F.max_by)(agg.value, sort_key)

        buckets = bucketed.groupBy("_part").agg(
            *(aggregate_bucket(agg).alias(name) for name, agg in aggs.items())
        )
        group_window = Window.partitionBy(*(f"_part.{key}" for key in self.keys))
        ordered_window = group_window.orderBy(self._direction("_part._slice"))
        carryover_cols = (
            agg.running(F.col(name), ordered_window).alias(f"_{name}")
            for name, agg in aggs.items()
        )
        has_carryover = " OR ".join(f"`_{name}` IS NOT NULL" for name in aggs)
        return buckets.select("_part", *carryover_cols).filter(has_carryover)

    def _direction(self, column: str) -> Column:
        return F.desc(column) if self.descending else F.asc(column)


def event_time_window(
    *keys: str,
    ties: Sequence[str] = (),
    backwards: bool = False,
    slice_length: int = HOUR,
) -> BucketedWindow:
    """Build a time-bucketed window ordered by ``event_timestamp``, with ``ties`` as tiebreakers.

    If ``backwards`` is set, the order is descending, so preceding rows are later in time.
    """
    bucket_id = floor_div("event_timestamp", slice_length)
    return BucketedWindow(
        keys, ["event_timestamp", *ties], bucket_id, descending=backwards
    )
