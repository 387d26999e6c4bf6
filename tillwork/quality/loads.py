"""Completeness, duplicate and freshness checks for daily loads. All inputs are uncleaned tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import (
    DEFAULT_RANGE,
    HOUR,
    LOAD_HOUR,
    SECOND,
    DayRange,
    parse_day,
    parse_date_string,
    try_parse_day,
    utc_micros,
)
from tillwork.functions.events import PURCHASE, SESSION_START, is_event, when_purchase
from tillwork.functions.numbers import floor_div, safe_divide, total, zero_fill
from tillwork.operators.calendar import collect_event_dates, fill_calendar, last_day
from tillwork.operators.events import EVENT_KEY
from tillwork.operators.joins import null_safe_join, union_all
from tillwork.operators.ranking import exact_quantiles
from tillwork.sources.scratch import materialize

# The UTC hour by which the morning load must have run.
DEADLINE_HOUR = 8


def plan_load_requests(
    requests: DataFrame,
    raw: DataFrame,
    source: DataFrame,
    default_range: DayRange = DEFAULT_RANGE,
) -> DataFrame:
    """Validate requested date ranges and report what each would ingest and skip (a dry run).

    Counts come from the cumulative totals at a range's two bounds, regardless of its length.
    """
    totals = materialize(_cumulative_daily_totals(raw, source))
    start = try_parse_day(F.coalesce("start_date", F.lit(default_range.start)))
    end = try_parse_day(F.coalesce("end_date", F.lit(default_range.end)))
    ranges = requests.select(
        "request_id",
        (F.datediff(end, start) + 1).cast("long").alias("length"),
        F.least(F.date_sub(start, 1), last_day(totals)).alias("before_day"),
        F.least(end, last_day(totals)).alias("through_day"),
    )
    for bound in ("before", "through"):
        ranges = null_safe_join(
            ranges, totals.toDF(f"{bound}_day", bound), [f"{bound}_day"], "left"
        )

    length = F.col("length")
    days_skipped, days_to_ingest, rows_to_ingest = (
        zero_fill(f"through.{name}") - zero_fill(f"before.{name}")
        for name in ("skipped", "to_ingest", "rows")
    )
    counts = {
        "days_requested": length,
        "days_skipped": days_skipped,
        "days_to_ingest": days_to_ingest,
        "days_unavailable": length - days_skipped - days_to_ingest,
        "rows_to_ingest": rows_to_ingest,
    }
    return ranges.select(
        "request_id",
        F.when(length > 0, "ok")
        .when(length <= 0, "empty")
        .otherwise("invalid")
        .alias("status"),
        *(
            F.when(length > 0, n).when(length <= 0, 0).alias(name)
            for name, n in counts.items()
        ),
    )


def missing_day_ranges(raw: DataFrame, end_date: str = DEFAULT_RANGE.end) -> DataFrame:
    """Return the date ranges to backfill between the table's first day and ``end_date``."""
    end = F.lit(parse_date_string(end_date))
    loaded_days = (
        raw.filter(F.col("event_date") <= end_date).select("event_date").distinct()
    )
    next_loaded = F.lead(parse_day()).over(Window.orderBy("event_date"))
    gaps = loaded_days.select(
        F.date_add(parse_day(), 1).alias("gap_start"),
        F.coalesce(F.date_sub(next_loaded, 1), end).alias("gap_end"),
    )
    day_count = F.datediff("gap_end", "gap_start").cast("long") + 1
    return gaps.withColumn("day_count", day_count).filter("day_count > 0")


def check_daily_row_counts(raw: DataFrame) -> DataFrame:
    """Flag empty, low and high row counts against the trailing 7-day mean of loaded days."""
    daily_counts = _aggregate_by_calendar_day(
        raw,
        F.count("*").alias("row_count"),
        F.count_if(is_event(PURCHASE)).alias("purchase_rows"),
        F.count_if(is_event(SESSION_START)).alias("start_rows"),
    )
    trailing_window = Window.orderBy("event_date").rowsBetween(-7, -1)
    window_rows = F.sum("row_count").over(trailing_window)
    loaded_days = F.count("row_count").over(trailing_window)
    # Cross-multiply to keep the comparisons in integer arithmetic.
    scaled_count = F.col("row_count") * loaded_days * 2
    status = (
        F.when(F.isnull("row_count"), "empty")
        .when(scaled_count < window_rows, "low")
        .when(scaled_count > window_rows * 3, "high")
        .otherwise("ok")
    )
    classified = daily_counts.withColumns(
        {"baseline": safe_divide(window_rows, loaded_days), "status": status}
    )
    return classified.fillna(0, ["row_count", "purchase_rows", "start_rows"])


def load_freshness(raw: DataFrame) -> DataFrame:
    """Compare each day's first load with the next morning's scheduled time and deadline."""
    first_loads = _aggregate_by_calendar_day(
        raw, F.min("ingested_at").alias("first_loaded_at")
    )
    loaded_micros = F.unix_micros("first_loaded_at")
    micros_late = loaded_micros - utc_micros("event_date", 1, DEADLINE_HOUR)
    status = (
        F.when(loaded_micros.isNull(), "missing")
        .when(loaded_micros < utc_micros("event_date", 1, LOAD_HOUR), "early")
        .when(micros_late > 0, "late")
        .otherwise("on_time")
    )
    seconds_late = F.when(micros_late > 0, floor_div(micros_late, SECOND)).when(
        micros_late <= 0, 0
    )
    return first_loads.withColumns({"status": status, "seconds_late": seconds_late})


def reconcile_source_and_raw(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile the landing table with its source per day: missing, surplus and unloaded events.

    Both sides are unioned and counted in one aggregation, as a join would fan out on duplicates.
    Individual event keys are only compared, and therefore shuffled, for days present in both.
    """
    is_common_date = F.col("event_date").isin(
        sorted(collect_event_dates(source) & collect_event_dates(raw))
    )

    def prepare_side(events: DataFrame, prefix: str, revenue_column: str) -> DataFrame:
        return events.select(
            "event_date",
            *(F.when(is_common_date, F.col(key)).alias(key) for key in EVENT_KEY[1:]),
            F.lit(1).alias(f"{prefix}_rows"),
            when_purchase(revenue_column).alias(f"{prefix}_revenue"),
        )

    sides = [
        prepare_side(source, "source", "ecommerce.purchase_revenue"),
        prepare_side(raw, "raw", "purchase_revenue"),
    ]
    row_totals = [total(name).alias(name) for name in ("source_rows", "raw_rows")]
    revenue_totals = [
        total(name).alias(name) for name in ("source_revenue", "raw_revenue")
    ]
    row_diff = F.col("source_rows") - F.col("raw_rows")
    event_totals = (
        union_all(sides).groupBy(*EVENT_KEY).agg(*row_totals, *revenue_totals)
    )
    daily_totals = event_totals.groupBy("event_date").agg(
        *row_totals,
        total(F.when(row_diff > 0, row_diff)).alias("missing_rows"),
        total(F.when(row_diff < 0, -row_diff)).alias("surplus_rows"),
        *revenue_totals,
    )
    status = (
        F.when(F.col("raw_rows") == 0, "not_loaded")
        .when(F.col("source_rows") == 0, "not_in_source")
        .when(F.col("missing_rows") + F.col("surplus_rows") == 0, "equal")
        .otherwise("differs")
    )
    return daily_totals.withColumn("status", status)


def arrival_delay_profile(source: DataFrame) -> DataFrame:
    """Profile daily arrival delays in microseconds and the late data one morning load would miss."""
    arrival_micros = F.unix_micros("arrived_at")
    events = source.select(
        parse_day().alias("event_date"),
        (arrival_micros - F.col("event_timestamp")).alias("delay"),
        (arrival_micros > utc_micros(parse_day(), 1, LOAD_HOUR)).alias("missed"),
        when_purchase("ecommerce.purchase_revenue").alias("revenue"),
    )
    percentiles = {"median_delay": 50, "p95_delay": 95, "p99_delay": 99}
    late_metrics = {
        "over_24h": F.count_if(F.col("delay") > 24 * HOUR),
        "over_48h": F.count_if(F.col("delay") > 48 * HOUR),
        "missed_rows": F.count_if("missed"),
        "missed_revenue": total(F.when(F.col("missed"), F.col("revenue"))),
    }
    daily_stats = events.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        *(value.alias(name) for name, value in late_metrics.items()),
    )
    quantiles = exact_quantiles(events, ["event_date"], "delay", percentiles)
    profile = daily_stats.join(quantiles, "event_date", "left")
    return profile.select("event_date", "row_count", *percentiles, *late_metrics)


def _aggregate_by_calendar_day(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by day over the table's full date range, with nulls for days without rows."""
    daily = (
        df.groupBy("event_date").agg(*aggregates).withColumn("event_date", parse_day())
    )
    return fill_calendar(daily, "event_date")


def _cumulative_daily_totals(raw: DataFrame, source: DataFrame) -> DataFrame:
    """Return inclusive running totals of loaded days, loadable days and loadable rows by date."""
    combined = union_all(
        [
            raw.select("event_date", F.lit(True).alias("loaded")),
            source.select("event_date", F.lit(False).alias("loaded")),
        ]
    )
    daily = _aggregate_by_calendar_day(
        combined, F.max("loaded").alias("loaded"), F.count("*").alias("rows")
    )
    running_window = Window.orderBy("event_date")
    is_loadable = ~F.col("loaded")
    totals = F.struct(
        F.count_if("loaded").over(running_window).alias("skipped"),
        F.count_if(is_loadable).over(running_window).alias("to_ingest"),
        F.sum(F.when(is_loadable, F.col("rows"))).over(running_window).alias("rows"),
    )
    return daily.select("event_date", totals.alias("totals"))
