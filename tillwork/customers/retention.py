"""Buyer retention. Each analysis first aggregates to one row per buyer per day, week or month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import month_start, week_start
from tillwork.functions.events import USER, when_purchase
from tillwork.functions.numbers import zero_fill
from tillwork.marts.blocks import filter_known_user_purchases
from tillwork.operators.calendar import fill_calendar, last_day


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase week, through the last week in the data."""
    buyer_weeks = (
        filter_known_user_purchases(events)
        .groupBy(USER, week_start().alias("week"))
        .agg(F.sum("purchase_revenue").alias("revenue"))
    )
    active_weeks = (
        buyer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(USER))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))
    )
    all_weeks = fill_calendar(
        active_weeks,
        "week",
        "7 DAYS",
        ["cohort_week"],
        last=week_start(last_day(events)),
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    cohort_size = F.first("active_buyers").over(cohort_window)
    return all_weeks.fillna(0).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        "active_buyers",
        (100 * F.col("active_buyers") / cohort_size).alias("retention_pct"),
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_size).alias(
            "running_revenue_per_buyer"
        ),
    )


def buyer_growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, won-back and lapsed buyers per month."""
    # Keep non-purchase events as one null-buyer row per month so the calendar spans all events.
    buyer_months = events.select(
        month_start().alias("month_start"), when_purchase(USER).alias("buyer")
    )
    prev_active_month = F.lag("month_start").over(
        Window.partitionBy("buyer").orderBy("month_start")
    )
    is_buyer = F.isnotnull("buyer")
    prev_month = F.add_months("month_start", -1)
    monthly_counts = (
        buyer_months.distinct()
        .withColumn("previous", prev_active_month)
        .groupBy("month_start")
        .agg(
            F.count("buyer").alias("active_buyers"),
            F.count_if(is_buyer & F.isnull("previous")).alias("new_buyers"),
            F.count_if(is_buyer & (F.col("previous") == prev_month)).alias(
                "retained_buyers"
            ),
        )
    )
    retained = F.col("retained_buyers")
    prev_active_buyers = zero_fill(
        F.lag("active_buyers").over(Window.orderBy("month_start"))
    )
    return (
        fill_calendar(monthly_counts, "month_start", "1 MONTH")
        .fillna(0)
        .select(
            "*",
            (F.col("active_buyers") - F.col("new_buyers") - retained).alias(
                "won_back_buyers"
            ),
            (prev_active_buyers - retained).alias("lapsed_buyers"),
        )
    )


def time_to_second_purchase(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve for days between first and second distinct purchase dates.

    Buyers who have not returned are right-censored at the last date in the data.
    """
    user_window = Window.partitionBy(USER).orderBy("event_date")
    purchase_days = (
        filter_known_user_purchases(events).select(USER, "event_date").distinct()
    )
    first_purchases = purchase_days.withColumns(
        {
            "number": F.row_number().over(user_window),
            "second": F.lead("event_date").over(user_window),
        }
    ).filter("number = 1")
    duration_days = F.datediff(
        F.coalesce("second", last_day(events)), "event_date"
    ).cast("long")
    durations = (
        first_purchases.withColumn("days_waited", duration_days)
        .groupBy("days_waited")
        .agg(F.count("*").alias("buyers"), F.count("second").alias("returned"))
        .withColumn(
            "at_risk", F.sum("buyers").over(Window.orderBy(F.desc("days_waited")))
        )
    )
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    return durations.select(
        "days_waited",
        "at_risk",
        "returned",
        (F.col("buyers") - F.col("returned")).alias("censored"),
        F.product(conditional_survival)
        .over(Window.orderBy("days_waited"))
        .alias("not_returned_share"),
    )
