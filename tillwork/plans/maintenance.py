"""Idempotent maintenance and repair jobs for stored tables."""

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import parse_day
from tillwork.functions.events import USER, when_purchase
from tillwork.functions.numbers import total
from tillwork.marts.blocks import filter_known_user_purchases
from tillwork.marts.catalog import DAILY
from tillwork.marts.kpis import daily_metrics
from tillwork.operators.calendar import collect_event_dates
from tillwork.operators.events import flatten_events, stage_events, stamp_ingestion
from tillwork.operators.joins import null_safe_join, repeat_rows
from tillwork.plans.warehouse import Warehouse
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.scratch import materialize, release
from tillwork.sources.tables import filter_by_dates
from tillwork.sources.versioned import KeyedTable


def merge_late_events(source: DataFrame, landing: DatePartitionedTable) -> DataFrame:
    """Append late-arriving events to already loaded partitions and return the appended rows.

    Events have no id, so the tables are compared as multisets of whole rows: each event is appended
    once for every extra occurrence in the source, like ``EXCEPT ALL``.
    """
    raw_events = landing.read(collect_event_dates(source)).drop("ingested_at")
    loaded_dates = collect_event_dates(raw_events)
    source_events = flatten_events(filter_by_dates(source, loaded_dates)).drop(
        "ingested_at"
    )
    count_diffs = (
        source_events.withColumn("owed", F.lit(1))
        .unionByName(raw_events.withColumn("owed", F.lit(-1)))
        .groupBy(*raw_events.columns)
        .agg(F.sum("owed").alias("owed"))
    )
    now = datetime.now(timezone.utc)
    landing.append(stamp_ingestion(repeat_rows(count_diffs, "owed", "copy"), now))
    return landing.read(loaded_dates).filter(F.col("ingested_at") == now)


def repair_double_loads(
    landing: DatePartitionedTable, force: bool = False
) -> DataFrame:
    """Keep the latest load for each date, rewriting only partitions loaded more than once.

    Returns ``load_count``, ``rows_before`` and ``revenue_removed`` for every date.

    Merged late events look like a small latest load, and keeping only those would drop the rest of
    the partition. The job therefore fails if the latest load is smaller than an earlier one, unless
    ``force`` is set.
    """
    load_stats = (
        landing.read()
        .groupBy("event_date", "ingested_at")
        .agg(
            F.count("*").alias("rows"),
            F.sum(when_purchase("purchase_revenue")).alias("revenue"),
        )
    )
    is_superseded = F.col("ingested_at") < F.col("latest_load")
    partition_stats = materialize(
        load_stats.withColumn(
            "latest_load", F.max("ingested_at").over(Window.partitionBy("event_date"))
        )
        .groupBy("event_date", "latest_load")
        .agg(
            F.count("*").alias("load_count"),
            F.sum("rows").alias("rows_before"),
            total(F.when(is_superseded, F.col("revenue"))).alias("revenue_removed"),
            (F.max_by("rows", "ingested_at") < F.max("rows")).alias("shrinks"),
        )
    )
    if not force and (
        unsafe_dates := collect_event_dates(partition_stats.filter("shrinks"))
    ):
        raise ValueError(
            f"the latest load is not the largest on {', '.join(sorted(unsafe_dates))}"
        )
    latest_loads = partition_stats.filter("load_count > 1").selectExpr(
        "event_date", "latest_load AS ingested_at"
    )
    if dates_to_repair := collect_event_dates(latest_loads):
        landing.write_days(
            landing.read(dates_to_repair).join(
                latest_loads, latest_loads.columns, "left_semi"
            )
        )
    return partition_stats.drop("latest_load", "shrinks")


def compact(table: DatePartitionedTable, rows_per_file: int = 1_000_000) -> set[str]:
    """Compact each date partition into the fewest files of at most ``rows_per_file`` rows.

    Returns the dates that needed compaction. An interrupted job is safe to rerun.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be positive, got {rows_per_file}")
    table.finish_rewrite(rows_per_file)
    file_counts = table.file_counts()
    if not file_counts:
        return set()

    file_name = F.col("_metadata.file_name").alias("file")
    row_offset = F.sum("count").over(
        Window.partitionBy("event_date").orderBy("file")
    ) - F.col("count")
    file_stats = table.read().groupBy("event_date", file_name).count()
    file_stats = materialize(file_stats.withColumn("first", row_offset))
    partition_stats = (
        file_stats.groupBy("event_date").agg(F.sum("count"), F.max("count")).collect()
    )
    dates_to_compact = {
        day
        for day, row_count, max_file_rows in partition_stats
        if max_file_rows > rows_per_file
        or file_counts[day] > math.ceil(row_count / rows_per_file)
    }
    if dates_to_compact:
        df = table.read(dates_to_compact).select(
            "*", file_name, F.col("_metadata.row_index").alias("index")
        )
        with_offsets = null_safe_join(df, file_stats, ["event_date", "file"])
        table.rewrite_days(
            with_offsets.withColumn("row_no", F.expr("first + index")), rows_per_file
        )
    release(file_stats)
    return dates_to_compact


def upsert_first_purchases(events: DataFrame, buyers: KeyedTable) -> int:
    """Upsert purchase dates from flat or nested events into the buyer table and return its version.

    Only new buyers and buyers whose first or last purchase date changed are written.
    """
    version = buyers.versions.latest_version() + 1
    purchase_dates = (
        filter_known_user_purchases(events)
        .groupBy(USER)
        .agg(F.min(parse_day()).alias("earliest"), F.max(parse_day()).alias("latest"))
    )
    first_date = F.least("earliest", "first_purchase_date")
    last_date = F.greatest("latest", "last_purchase_date")
    has_changed = ~first_date.eqNullSafe(F.col("first_purchase_date")) | (
        last_date > F.col("last_purchase_date")
    )
    changes = (
        purchase_dates.join(buyers.read(version - 1), USER, "left")
        .filter(has_changed)
        .withColumns(
            {"first_purchase_date": first_date, "last_purchase_date": last_date}
        )
    )
    buyers.upsert(changes, version)
    return version


def backfilled_events(raw_events: DataFrame, source: DataFrame) -> DataFrame:
    """Return the landing data with every date in ``source`` reloaded, without writing it."""
    history = raw_events.filter(~F.col("event_date").isin(collect_event_dates(source)))
    return history.unionByName(flatten_events(source))


def restate_daily_metrics(raw_events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute the stored daily mart from corrected events.

    Returns the dates that changed, each with its ``outcome`` and its KPIs ``before`` and ``after``.
    A backfilled purchase can change which buyers count as new on dates whose events are unchanged.
    """
    existing_metrics = warehouse.read_mart(DAILY)
    kpis = F.struct(*existing_metrics.columns[1:])
    before = existing_metrics.select("event_date", kpis.alias("before"))
    after = daily_metrics(stage_events(raw_events)).select(
        "event_date", kpis.alias("after")
    )
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("after"), "deleted")
        .when(~F.equal_null("before", "after"), "updated")
    )
    comparison = materialize(
        before.join(after, "event_date", "full").withColumn("outcome", outcome)
    )
    changes = comparison.filter("outcome IS NOT NULL")
    unchanged = comparison.filter("outcome IS NULL").select("event_date", "before.*")
    upserted = changes.filter("outcome != 'deleted'").select("event_date", "after.*")
    warehouse.write_mart(DAILY, unchanged.unionByName(upserted))
    return changes
