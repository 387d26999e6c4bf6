"""Date spines and gap filling for time series.

The windows here and in their callers run over one row per day, week or month. Partition size is
bounded by the date range rather than event volume, so they need no bucketing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillwork.functions.days import DayRange, format_day, parse_day


def date_spine(spark: SparkSession, date_range: DayRange) -> DataFrame:
    """Return one row per day in the range, with ``event_date`` as a ``yyyyMMdd`` string."""
    day = F.date_add(parse_day(F.lit(date_range.start)), F.col("id").cast("int"))
    return spark.range(0, len(date_range), numPartitions=1).select(
        format_day(day).alias("event_date")
    )


def spanned_days(raw_events: DataFrame) -> DataFrame:
    """Return the date spine from a table's earliest ``yyyyMMdd`` date to its latest."""
    date_sequence = raw_events.agg(
        F.sequence(F.min(parse_day()), F.max(parse_day())).alias("days")
    )
    days = date_sequence.select(F.explode("days").alias("day"))
    return days.select(format_day("day").alias("event_date"))


def collect_event_dates(df: DataFrame) -> set[str]:
    """Collect the distinct event dates for partition pruning in later scans."""
    return {row.event_date for row in df.select("event_date").distinct().collect()}


def first_day(events: DataFrame) -> Column:
    """Return the earliest ``event_date`` as a scalar subquery."""
    return events.agg(F.min("event_date")).scalar()


def last_day(events: DataFrame) -> Column:
    """Return the latest ``event_date`` as a scalar subquery."""
    return events.agg(F.max("event_date")).scalar()


def preceding_days_window(*keys: str) -> WindowSpec:
    """Return a window over a group's preceding days, assuming one row per ``event_date``."""
    window = Window.partitionBy(*keys).orderBy("event_date")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def fill_calendar(
    df: DataFrame,
    period_col: str,
    step: str = "1 DAY",
    keys: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill gaps in each group's time series with a row of nulls per missing period.

    ``df`` must have at most one row per group and period. Each series runs from ``first`` to
    ``last``, which default to the group's earliest and latest period.
    """
    current_period = F.col(period_col)
    interval = F.expr(f"INTERVAL {step}")
    window = Window.partitionBy(*keys).orderBy(period_col)
    start, end = (current_period if bound is None else bound for bound in (first, last))
    ranges = df.withColumns(
        {
            "_from": F.when(F.row_number().over(window) == 1, start).otherwise(
                current_period
            ),
            "_to": F.coalesce(F.lead(period_col).over(window) - interval, end),
        }
    )
    filled = ranges.withColumn(
        "_period", F.explode(F.sequence("_from", "_to", interval))
    )
    value_cols = [name for name in df.columns if name not in (*keys, period_col)]
    return filled.select(
        *keys,
        F.col("_period").alias(period_col),
        *(
            F.when(F.col("_period") == current_period, F.col(name)).alias(name)
            for name in value_cols
        ),
    )
