"""Metrics for tracked sessions, and sessionization by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import MINUTE
from tillwork.functions.events import (
    ENGAGED_PARAM,
    PURCHASE,
    SESSION_START,
    USER,
    event_param,
    flag_to_boolean,
    is_event,
    when_purchase,
    session_id,
)
from tillwork.functions.numbers import floor_div, total
from tillwork.operators.events import filter_not_null

SESSION_KEYS = [USER, "session_id"]


def session_facts(events: DataFrame) -> DataFrame:
    """Aggregate cleaned events per tracked session, even if it spans days or has no start event."""
    sessions = filter_not_null(events, *SESSION_KEYS).groupBy(*SESSION_KEYS)
    return sessions.agg(
        F.min("event_date").alias("session_date"),
        F.count("*").alias("event_count"),
        F.count_if(is_event("page_view")).alias("page_views"),
        (F.max("event_timestamp") - F.min("event_timestamp")).alias("duration_micros"),
        (F.count_if(is_event(SESSION_START)) > 0).alias("has_start"),
        F.bool_or("session_engaged").alias("engaged"),
        F.count_distinct(when_purchase("event_timestamp")).alias("order_count"),
        total(when_purchase("purchase_revenue")).alias("revenue"),
        _earliest_non_null("traffic_medium").alias("traffic_medium"),
    )


def landing_page_conversion(nested_events: DataFrame) -> DataFrame:
    """Aggregate sessions, engagement and revenue by landing page (a session's first page view)."""
    url = event_param("page_location", "string_value")
    page = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    events = nested_events.select(
        USER,
        session_id().alias("session_id"),
        "event_timestamp",
        "event_name",
        F.when(is_event("page_view"), page).alias("page"),
        flag_to_boolean(event_param(ENGAGED_PARAM, "string_value")).alias("engaged"),
        "ecommerce.purchase_revenue",
    )
    sessions = (
        filter_not_null(events, *SESSION_KEYS)
        .groupBy(*SESSION_KEYS)
        .agg(
            _earliest_non_null("page").alias("landing_page"),
            F.bool_or("engaged").alias("engaged"),
            F.bool_or(is_event(PURCHASE)).alias("converted"),
            F.sum(when_purchase("purchase_revenue")).alias("revenue"),
        )
    )
    return (
        filter_not_null(sessions, "landing_page")
        .groupBy("landing_page")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if("engaged").alias("engaged_sessions"),
            F.count_if("converted").alias("converted_sessions"),
            total("revenue").alias("revenue"),
        )
    )


def sessionize_by_gap(events: DataFrame, gap_micros: int = 30 * MINUTE) -> DataFrame:
    """Split each user's cleaned events into visits wherever inactivity exceeds ``gap_micros``.

    A time bucket as wide as the gap cannot span two visits. Events are therefore pre-aggregated
    per bucket, and only the buckets are sorted, regardless of how many events a user has.
    """
    bucketed_events = filter_not_null(events, USER, "event_timestamp").withColumn(
        "slot", floor_div("event_timestamp", gap_micros)
    )
    buckets = bucketed_events.groupBy(USER, "slot").agg(
        F.min("event_timestamp").alias("start_micros"),
        F.max("event_timestamp").alias("end_micros"),
        F.count("*").alias("event_count"),
        total(when_purchase("purchase_revenue")).alias("revenue"),
    )
    user_window = Window.partitionBy(USER).orderBy("slot")
    idle_micros = F.try_subtract("start_micros", F.lag("end_micros").over(user_window))
    buckets = buckets.withColumn(
        "opens", idle_micros.isNull() | (idle_micros > gap_micros)
    )
    buckets = buckets.withColumn("visit_no", F.count_if("opens").over(user_window))

    visit_window = Window.partitionBy(USER, "visit_no")
    visit_metrics = {
        "start_micros": F.min("start_micros").over(visit_window),
        "end_micros": F.max("end_micros").over(visit_window),
        "event_count": F.sum("event_count").over(visit_window),
    }
    buckets = buckets.withColumns(
        {**visit_metrics, "revenue": F.sum("revenue").over(visit_window)}
    )
    tracked_sessions = bucketed_events.select(USER, "slot", "session_id").distinct()
    return (
        tracked_sessions.join(buckets, [USER, "slot"])
        .groupBy(USER, "visit_no", *visit_metrics)
        .agg(
            F.count_distinct("session_id").alias("tracked_sessions"),
            F.max("revenue").alias("revenue"),
        )
    )


def _earliest_non_null(column: str) -> Column:
    """Return the earliest non-null value with a timestamp, breaking ties by smallest value."""
    is_valid = F.isnotnull("event_timestamp") & F.isnotnull(column)
    return F.min(F.when(is_valid, F.struct("event_timestamp", column)))[column]
