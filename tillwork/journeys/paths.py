"""Funnel and path analysis within sessions.

Bot sessions can be arbitrarily long, so a session's raw events are never collected into one array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import MINUTE
from tillwork.functions.events import FUNNEL_STEPS, is_event, step_number
from tillwork.journeys.sessions import SESSION_KEYS
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.joins import (
    null_safe_join,
    repartition_with_adaptive_dedup,
    union_all,
)
from tillwork.operators.ordered import event_time_window
from tillwork.operators.ranking import with_ranks
from tillwork.sources.scratch import materialize

# Events included in a path. Their order here breaks timestamp ties.
PATH_STEPS = (
    "page_view",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
)

_TIME_BUCKET_MICROS = 5 * MINUTE


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per day that reach product view, cart, checkout and purchase in order.

    The first view and last purchase give the widest interval for the intermediate steps, so funnel
    depth depends on the earliest cart after that view and the latest checkout before that purchase.
    """
    view, cart, checkout, purchase = FUNNEL_STEPS
    timestamp = F.col("event_timestamp")

    def get_event_time(event_name: str, condition: Column | bool = True) -> Column:
        return F.when(is_event(event_name) & condition, timestamp)

    valid_events = filter_not_null(events, *SESSION_KEYS, "event_timestamp")
    sessions = materialize(
        valid_events.groupBy(*SESSION_KEYS).agg(
            F.min("event_date").alias("session_date"),
            F.min(get_event_time(view)).alias("viewed_at"),
            F.max(get_event_time(purchase)).alias("bought_at"),
        )
    )
    intermediate_steps = (
        null_safe_join(
            filter_event(valid_events, cart, checkout),
            filter_not_null(sessions, "viewed_at"),
            SESSION_KEYS,
        )
        .groupBy("session_date", F.struct(*SESSION_KEYS).alias("session"))
        .agg(
            F.min(get_event_time(cart, timestamp >= F.col("viewed_at"))).alias(
                "carted_at"
            ),
            F.max(get_event_time(checkout)).alias("last_checkout"),
            F.max(get_event_time(checkout, timestamp <= F.col("bought_at"))).alias(
                "paid_checkout"
            ),
        )
    )
    return (
        union_all([sessions, intermediate_steps])
        .groupBy("session_date")
        .agg(
            F.count("session_id").alias("session_count"),
            F.count("viewed_at").alias("viewed"),
            F.count("carted_at").alias("carted"),
            F.count_if(F.col("last_checkout") >= F.col("carted_at")).alias(
                "checked_out"
            ),
            F.count_if(F.col("paid_checkout") >= F.col("carted_at")).alias("purchased"),
        )
    )


def session_paths(events: DataFrame) -> DataFrame:
    """Count and rank full session paths, collapsing consecutive duplicate steps.

    Duplicates are dropped before collecting, so no array is longer than the path itself. Each step
    is encoded as a single digit until the paths have been counted.
    """
    valid_events = filter_not_null(
        filter_event(events, *PATH_STEPS), *SESSION_KEYS, "event_timestamp"
    )
    step_events = valid_events.select(
        *SESSION_KEYS, "event_timestamp", step_number(PATH_STEPS).alias("step")
    )
    session_window = event_time_window(
        *SESSION_KEYS, ties=["step"], slice_length=_TIME_BUCKET_MICROS
    )
    # The window and its summaries reuse this shuffle. Duplicate rows would be collapsed anyway.
    step_events = repartition_with_adaptive_dedup(step_events, session_window.part)
    step_changes = session_window.with_previous(step_events, before="step").filter(
        "NOT step <=> before"
    )
    steps = F.sort_array(F.collect_list(F.struct("event_timestamp", "step")))["step"]
    encoded_path = F.array_join(steps.cast("array<string>"), "")
    sessions = step_changes.groupBy(*SESSION_KEYS).agg(encoded_path.alias("route"))
    path_counts = materialize(
        sessions.groupBy("route").agg(F.count("*").alias("session_count"))
    )

    path = F.col("route")
    for digit, name in enumerate(PATH_STEPS, start=1):
        path = F.replace(path, F.lit(str(digit)), F.lit(f">{name}"))
    total_sessions = path_counts.agg(F.sum("session_count")).scalar()
    return with_ranks(path_counts, path_rank="session_count").select(
        F.substr(path, F.lit(2)).alias("path"),
        F.length("route").cast("long").alias("step_count"),
        "session_count",
        (F.col("session_count") / total_sessions).alias("session_share"),
        "path_rank",
    )
