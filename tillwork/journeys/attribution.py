"""Attribution of orders and revenue to traffic media."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import HOUR
from tillwork.functions.events import (
    NOT_SET,
    PURCHASE,
    SESSION_START,
    USER,
    is_event,
    when_purchase,
    when_session_start,
)
from tillwork.functions.numbers import safe_divide, total
from tillwork.journeys.markov import expected_conversions_by_state
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.ordered import BucketedWindow, last_non_null, event_time_window
from tillwork.sources.scratch import materialize

UNATTRIBUTED = "(unattributed)"


def revenue_attribution(
    events: DataFrame, lookback_micros: int = 720 * HOUR
) -> DataFrame:
    """Attribute order revenue to media using first-touch, last-touch and linear models.

    A touchpoint is assigned to the user's next order if that occurs within ``lookback_micros``.
    """
    order_timestamp = F.when(F.col("is_order"), F.col("event_timestamp"))
    steps = _get_touchpoints_and_orders(events)
    steps = _reverse_chronological_window().with_preceding(
        steps, next_order=last_non_null(order_timestamp)
    )
    steps = steps.withColumn("ordered_at", F.coalesce(order_timestamp, "next_order"))
    touchpoint = F.when(~F.col("is_order"), F.struct("event_timestamp", "medium"))
    # One row per order and medium. The order's own row has a null medium and holds the revenue.
    order_media = (
        steps.filter(F.try_subtract("ordered_at", "event_timestamp") <= lookback_micros)
        .groupBy(USER, "ordered_at", "medium")
        .agg(
            F.count("medium").alias("touches"),
            F.min(touchpoint).alias("first"),
            F.max(touchpoint).alias("last"),
            F.sum("revenue").alias("revenue"),
        )
    )
    order_window = Window.partitionBy(USER, "ordered_at")
    attributions = order_media.select(
        F.coalesce("medium", F.lit(UNATTRIBUTED)).alias("traffic_medium"),
        F.sum("revenue").over(order_window).alias("revenue"),
        F.equal_null("first", F.min("first").over(order_window)).alias("is_first"),
        F.equal_null("last", F.max("last").over(order_window)).alias("is_last"),
        F.coalesce(
            safe_divide("touches", F.sum("touches").over(order_window)), F.lit(1.0)
        ).alias("weight"),
    )
    revenue = F.col("revenue")
    return (
        attributions.filter("weight > 0")
        .groupBy("traffic_medium")
        .agg(
            F.count("*").alias("orders_touched"),
            total(F.when(F.col("is_first"), revenue)).alias("first_touch_revenue"),
            total(F.when(F.col("is_last"), revenue)).alias("last_touch_revenue"),
            F.sum(revenue * F.col("weight")).alias("linear_revenue"),
        )
    )


def markov_channel_attribution(events: DataFrame) -> DataFrame:
    """Attribute conversions to each medium by its removal effect in a Markov chain of journeys.

    A journey is a user's touchpoints up to an order. Touchpoints with no subsequent order form a
    non-converting journey.
    """
    steps = _get_touchpoints_and_orders(events)
    steps = _reverse_chronological_window().with_previous(
        steps, dst="medium", converts="is_order"
    )
    transitions = materialize(
        steps.filter("NOT is_order")
        .groupBy(F.col("medium").alias("src"), "dst")
        .agg(F.count("*").alias("moves"), F.count_if("converts").alias("conversions"))
    )
    terminal_transitions = transitions.filter("dst IS NULL")
    journey_count, conversion_count = terminal_transitions.agg(
        total("moves"), total("conversions")
    ).first()
    medium_stats = (
        transitions.groupBy("src")
        .agg(F.sum("moves").alias("touch_count"))
        .join(expected_conversions_by_state(transitions), "src", "left")
        .withColumn("lost", F.least("through", F.lit(conversion_count)))
    )
    lost_conversions = F.col("lost")
    total_lost = medium_stats.agg(F.sum("lost")).scalar()
    return medium_stats.select(
        F.col("src").alias("traffic_medium"),
        "touch_count",
        F.round(
            safe_divide(conversion_count - lost_conversions, F.lit(journey_count)), 10
        ).alias("conversion_without"),
        F.round(safe_divide(lost_conversions, F.lit(conversion_count)), 10).alias(
            "removal_effect"
        ),
        F.round(conversion_count * safe_divide(lost_conversions, total_lost), 10).alias(
            "attributed_orders"
        ),
    )


def _get_touchpoints_and_orders(events: DataFrame) -> DataFrame:
    """Return each user's distinct session starts with ``medium`` and orders with ``revenue``."""
    valid_events = filter_not_null(
        filter_event(events, PURCHASE, SESSION_START), USER, "event_timestamp"
    )
    return valid_events.groupBy(
        USER,
        "event_timestamp",
        is_event(PURCHASE).alias("is_order"),
        when_session_start(F.coalesce("traffic_medium", F.lit(NOT_SET))).alias(
            "medium"
        ),
    ).agg(F.sum(when_purchase("purchase_revenue")).alias("revenue"))


def _reverse_chronological_window() -> BucketedWindow:
    """Build a per-user window, latest first. On ties, touchpoints count as earlier than orders."""
    return event_time_window(USER, ties=["is_order", "medium"], backwards=True)
