"""Gap-filled daily and weekly time series, computed from cleaned events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import week_start
from tillwork.functions.events import USER, when_purchase
from tillwork.functions.numbers import exact, safe_divide, total, zero_fill
from tillwork.operators.calendar import (
    preceding_days_window,
    fill_calendar,
    first_day,
    last_day,
)
from tillwork.operators.joins import null_safe_join
from tillwork.sources.scratch import materialize


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, with trailing buyers and revenue.

    Each user is counted on their first active day in a window. Whether a day is the first depends
    only on the gap since their previous activity, so user-days are pre-aggregated by gap length
    instead of being exploded across windows.
    """
    max_days = 28
    user_days = events.groupBy(USER, "event_date").agg(
        F.sum(when_purchase("purchase_revenue")).alias("revenue")
    )
    history_window = preceding_days_window(USER)

    def days_since_last(condition: Column) -> Column:
        day = F.when(condition & F.isnotnull(USER), F.col("event_date"))
        gap_days = F.datediff(day, F.max(day).over(history_window))
        return F.when(day.isNotNull(), F.least(gap_days, F.lit(max_days)))

    gap_counts = (
        user_days.withColumns(
            {
                "visit": days_since_last(F.lit(True)),
                "order": days_since_last(F.isnotnull("revenue")),
            }
        )
        .groupBy("event_date", "visit", "order")
        .agg(F.count("*").alias("users"), F.sum("revenue").alias("revenue"))
    )
    daily = gap_counts.groupBy("event_date").agg(
        F.collect_list(F.struct("event_date", "visit", "order", "users")).alias(
            "pauses"
        ),
        F.sum("revenue").alias("revenue"),
    )
    trailing_window = Window.orderBy("event_date").rowsBetween(1 - max_days, 0)
    rolling = fill_calendar(daily, "event_date").select(
        "event_date",
        F.flatten(F.collect_list("pauses").over(trailing_window)).alias("pauses"),
        zero_fill(F.sum("revenue").over(trailing_window)).alias("revenue_28d"),
    )

    def count_distinct_users(gap_field: str, window_days: int) -> Column:
        def accumulate(acc: Column, group: Column) -> Column:
            age = F.datediff("event_date", group["event_date"])
            is_first_in_window = (age < window_days) & (
                age + group[gap_field] >= window_days
            )
            return acc + F.when(is_first_in_window, group["users"]).otherwise(0)

        return F.aggregate("pauses", F.lit(0).cast("long"), accumulate)

    return rolling.select(
        "event_date",
        *(
            count_distinct_users("visit", days).alias(f"users_{days}d")
            for days in (1, 7, max_days)
        ),
        count_distinct_users("order", max_days).alias("buyers_28d"),
        "revenue_28d",
    ).withColumn("stickiness", safe_divide("users_1d", "users_28d"))


def weekly_country_growth(events: DataFrame) -> DataFrame:
    """Compute week-over-week growth, running total and share of revenue for each country."""
    week_col = "week_start_date"
    weekly = _build_revenue_series(events, "country", week_start(), "7 DAYS")
    weekly = weekly.withColumnRenamed("event_date", week_col)
    window = Window.partitionBy("country").orderBy(week_col)
    revenue = F.col("revenue")
    previous = F.col("previous")
    series = weekly.withColumns(
        {
            "previous": F.lag(revenue).over(window),
            "running": F.sum(revenue).over(window),
        }
    )
    totals = weekly.groupBy(week_col).agg(F.sum(revenue).alias("total"))
    return null_safe_join(series, totals, [week_col]).select(
        "country",
        week_col,
        revenue.cast("double"),
        previous.cast("double").alias("previous_revenue"),
        F.when(previous > 0, safe_divide(100 * (revenue - previous), previous)).alias(
            "growth_pct"
        ),
        F.col("running").cast("double").alias("running_revenue"),
        F.when(F.col("total") > 0, safe_divide(100 * revenue, "total")).alias(
            "share_pct"
        ),
    )


def revenue_anomalies(
    events: DataFrame, lookback_days: int = 28, mad_threshold: int = 3
) -> DataFrame:
    """Flag days on which a device category's revenue deviates sharply from its trailing median.

    Spread is the median absolute deviation (MAD), so a single outlier does not mask later spikes.
    """

    def twice_median(values: Column) -> Column:
        sorted_values = F.sort_array(values)
        return (
            sorted_values[(lookback_days - 1) // 2] + sorted_values[lookback_days // 2]
        )

    window = (
        Window.partitionBy("device_category")
        .orderBy("event_date")
        .rowsBetween(-lookback_days, -1)
    )
    # Scale the median by 2 and the MAD by 4 to avoid division and keep decimal arithmetic exact.
    deviations = F.transform(
        "history", lambda revenue: F.abs(2 * revenue - F.col("usual_x2"))
    )
    rolling_stats = (
        _build_revenue_series(events, "device_category", F.col("event_date"), "1 DAY")
        .withColumn("history", F.collect_list("revenue").over(window))
        .filter(F.array_size("history") == lookback_days)
        .withColumn("usual_x2", twice_median(F.col("history")))
        .withColumn("spread_x4", twice_median(deviations))
    )
    deviation_x4 = 4 * F.col("revenue") - 2 * F.col("usual_x2")
    threshold_x4 = F.nullifzero(mad_threshold * F.col("spread_x4"))
    flag = F.when(deviation_x4 > threshold_x4, "spike").when(
        deviation_x4 < -threshold_x4, "drop"
    )
    return rolling_stats.select(
        "device_category",
        "event_date",
        F.col("revenue").cast("double"),
        (F.col("usual_x2").cast("double") / 2).alias("usual_revenue"),
        (F.col("spread_x4").cast("double") / 4).alias("spread"),
        flag.otherwise("normal").alias("flag"),
    )


def _build_revenue_series(
    events: DataFrame, segment_col: str, period: Column, step: str
) -> DataFrame:
    """Return exact ``revenue`` per segment and period (``event_date``), filling gaps with zero."""
    totals = materialize(
        events.groupBy(segment_col, period.alias("event_date")).agg(
            total(when_purchase(exact("purchase_revenue"))).alias("revenue")
        )
    )
    filled = fill_calendar(
        totals, "event_date", step, [segment_col], first_day(totals), last_day(totals)
    )
    return filled.withColumn("revenue", zero_fill("revenue"))
