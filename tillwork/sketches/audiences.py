"""Approximate distinct visitor counts and audience overlap from cleaned events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import month_start, week_start
from tillwork.functions.events import USER, when_session_start, session_key
from tillwork.operators.calendar import first_day
from tillwork.operators.events import filter_not_null
from tillwork.operators.pairs import generate_member_pairs
from tillwork.sources.scratch import materialize

# Sketches of 2^14 entries have a standard error of 0.8%, so an error of 5% is six sigma away.
LG_NOMINAL_ENTRIES = 14


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute each day's exact row count and HyperLogLog visitor and session sketches (32 KB)."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(_hash_id(F.col(USER)), LG_NOMINAL_ENTRIES).alias("visitors"),
        F.hll_sketch_agg(
            _hash_id(when_session_start(session_key())), LG_NOMINAL_ENTRIES
        ).alias("sessions"),
    )


def visitor_rollups(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate visitors and sessions by day, week, month and all time."""
    period_starts = {
        "day": F.col("event_date"),
        "week": week_start(),
        "month": month_start(),
        "all": first_day(sketches),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["row_count", "visitors", "sessions"],
        list(period_starts),
        "grain",
        "period_start",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("session_count"),
    )


def channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate shared visitors for each pair of traffic sources, using a theta sketch per source.

    Sketches are shuffled in blocks, and each pair of blocks is intersected within a single task.
    """
    source_sketches = materialize(
        filter_not_null(events, "traffic_source", USER)
        .groupBy(F.col("traffic_source").alias("name"))
        .agg(
            F.theta_sketch_agg(_hash_id(F.col(USER)), LG_NOMINAL_ENTRIES).alias(
                "sketch"
            )
        )
    )
    visitors = F.theta_sketch_estimate("sketch").alias("visitors")
    sources = source_sketches.select(
        F.struct("name", visitors, "sketch").alias("member")
    )
    group_columns = {"group": F.lit(""), "size": F.lit(source_sketches.count())}
    pairs = generate_member_pairs(sources.withColumns(group_columns))
    overlap = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    return pairs.select(
        F.col("a.name").alias("source_a"),
        F.col("b.name").alias("source_b"),
        F.col("a.visitors").alias("visitors_a"),
        F.col("b.visitors").alias("visitors_b"),
        F.least(overlap, "a.visitors", "b.visitors").alias("shared_visitors"),
    )


def _hash_id(id_column: Column) -> Column:
    """Hash a string ID, preserving nulls. Sketches ignore empty strings, which are valid IDs."""
    return F.when(id_column.isNotNull(), F.xxhash64(id_column))
