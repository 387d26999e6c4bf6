"""Two-week forecast of daily revenue per device category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import parse_day
from tillwork.functions.events import when_purchase
from tillwork.functions.numbers import floor_div, safe_divide, total
from tillwork.operators.calendar import first_day
from tillwork.operators.joins import null_safe_join
from tillwork.sources.scratch import materialize


def forecast_revenue(
    shop_events: DataFrame,
    cutoff_date: date = date(2021, 1, 17),
    horizon_days: int = 14,
    lookback_days: int = 28,
) -> DataFrame:
    """Forecast revenue from nested events through ``cutoff_date`` and return it with the actuals.

    The forecast is a category's level over the last ``lookback_days`` times a shop-wide weekday
    factor from all history. Both use the interquartile mean for robustness to promotions and
    outages, and exclude days before the table's first date. The baseline is the simple mean of the
    last ``lookback_days`` calendar days.
    """
    daily = _daily_category_revenue(
        shop_events, cutoff_date, horizon_days, lookback_days
    ).withColumns(
        {
            "age": F.datediff(F.lit(cutoff_date), "event_date"),
            "weekday": F.weekday("event_date"),
        }
    )
    factors = _weekday_factors(daily.filter("age >= 0 AND observed"))
    daily = daily.join(factors, "weekday", "left").fillna(1, "factor")
    recent_revenue = F.when(
        F.col("age").between(0, lookback_days - 1), F.col("revenue")
    )
    category_window = Window.partitionBy("device_category")
    deseasonalized = F.when(F.col("observed"), recent_revenue / F.col("factor"))
    level = _interquartile_mean(F.collect_list(deseasonalized).over(category_window))
    return daily.select(
        "device_category",
        "event_date",
        F.col("revenue").alias("actual_revenue"),
        F.avg(recent_revenue).over(category_window).alias("baseline_revenue"),
        F.greatest(F.round(level * F.col("factor"), 4), F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    ).filter(F.col("event_date") > cutoff_date)


def _daily_category_revenue(
    shop_events: DataFrame, cutoff_date: date, horizon_days: int, lookback_days: int
) -> DataFrame:
    """Return zero-filled daily revenue over history and horizon for categories seen by the cutoff."""
    keys = ["device_category", "event_date"]
    totals = materialize(
        shop_events.groupBy(
            F.col("device.category").alias(keys[0]), parse_day().alias(keys[1])
        ).agg(total(when_purchase("ecommerce.purchase_revenue")).alias("revenue"))
    )
    categories = (
        totals.filter(F.col("event_date") <= cutoff_date)
        .select("device_category")
        .distinct()
    )
    start = F.least("opened", F.lit(cutoff_date - timedelta(days=lookback_days - 1)))
    dates = F.sequence(start, F.lit(cutoff_date + timedelta(days=horizon_days)))
    spine = categories.withColumn("opened", first_day(totals)).withColumn(
        "event_date", F.explode(dates)
    )
    daily = null_safe_join(spine, totals, keys, "left").fillna(0, "revenue")
    return daily.withColumn("observed", F.col("event_date") >= F.col("opened"))


def _weekday_factors(daily: DataFrame) -> DataFrame:
    """Estimate each weekday's seasonal factor as the ratio of its revenue to the weekly mean.

    Factors are smoothed towards 1 with one pseudo-observation. Weeks are counted back from the
    cutoff date, and days in a leading partial week use the mean of the first full week.
    """
    oldest_week = (
        floor_div(F.col("age") + F.datediff("event_date", "opened") + 1, 7) - 1
    )
    week = F.least(floor_div("age", 7), oldest_week).alias("week")
    revenue = F.greatest(F.sum("revenue"), F.lit(0)).alias("revenue")
    daily_totals = daily.groupBy("age", "weekday", week).agg(revenue)
    in_week_revenue = F.when(floor_div("age", 7) == F.col("week"), F.col("revenue"))
    week_mean = F.avg(in_week_revenue).over(Window.partitionBy("week"))
    num_weeks = F.count("ratio")
    factor = (_interquartile_mean(F.collect_list("ratio")) * num_weeks + 1) / (
        num_weeks + 1
    )
    ratios = daily_totals.withColumn("ratio", safe_divide("revenue", week_mean))
    return ratios.groupBy("weekday").agg(factor.alias("factor"))


def _interquartile_mean(values: Column) -> Column:
    """Return the mean of an array after trimming 25% from each tail, or null if it is empty."""
    trim_count = (F.array_size(values) / 4).cast("int")
    trimmed = F.slice(
        F.sort_array(values), trim_count + 1, F.array_size(values) - 2 * trim_count
    )
    return safe_divide(
        F.aggregate(trimmed, F.lit(0.0), lambda acc, x: acc + x), F.array_size(trimmed)
    )
