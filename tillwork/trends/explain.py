"""Attribute week-over-week changes in revenue and conversion rate to segments.

Each change is decomposed into additive contributions from the finest-grained segments. Broader
segments are then chosen by sequential covering: select the segment whose share of the change most
exceeds its share of the baseline, remove its rows, and repeat on the remainder. A week's
explanations therefore never double-count a sale.
"""

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import week_start
from tillwork.functions.events import (
    PURCHASE,
    SESSION_START,
    USER,
    when_purchase,
    when_session_start,
    session_key,
)
from tillwork.functions.numbers import exact, safe_divide, total
from tillwork.marts.blocks import join_first_purchase
from tillwork.operators.events import filter_event
from tillwork.operators.joins import null_safe_join, union_all
from tillwork.sources.scratch import materialize

_EVENT_DIMENSIONS = ["traffic_medium", "device_category", "country"]
DIMENSIONS = [*_EVENT_DIMENSIONS, "customer_type"]
WHOLE_SHOP = "(whole shop)"
EVERYTHING_ELSE = "(everything else)"

_MISSING_LABEL = "(missing)"
_CHANGE_COLUMNS = ["week_start_date", "metric", "value_before", "value_after"]
_MEASURE_COLUMNS = ["revenue", "orders", "sessions"]
_SHARE_COLUMNS = ["share_of_change", "share_of_base"]


def explain_kpi_change(events: DataFrame, max_segments: int = 3) -> DataFrame:
    """Return up to ``max_segments`` segments explaining each weekly revenue and conversion change.

    A final row holds any residual, so contributions sum to the total change. Its segment is
    ``(everything else)``, or ``(whole shop)`` if no segment stands out, as in a total outage.

    ``contribution`` is in the metric's unit and excludes rows covered by earlier explanations.
    ``share_of_change`` is its fraction of the total change, and can exceed 1 when other segments
    moved in the opposite direction. ``share_of_base`` is the segment's share of the previous
    week's revenue or sessions.
    """
    remaining = materialize(
        _compute_contributions(materialize(_aggregate_weekly_segments(events)))
    )
    remaining = remaining.withColumn("explanation_no", F.lit(1).cast("long"))
    label_parts = (
        F.concat(F.lit(f"{name}="), F.col("segment")[name]) for name in DIMENSIONS
    )
    label = F.concat_ws(" & ", *label_parts)
    explanations = []
    for rank in range(1, max_segments + 1):
        best = materialize(_select_best_segments(remaining))
        explanations.append(
            best.withColumns({"explanation_no": F.lit(rank), "segment": label})
        )
        joined = null_safe_join(
            remaining, best.select(*_CHANGE_COLUMNS, "segment"), _CHANGE_COLUMNS, "left"
        )
        next_rank = F.col("explanation_no") + F.isnotnull("segment").cast("long")
        unmatched = joined.filter(F.isnull("segment") | ~_matches_segment())
        remaining = unmatched.withColumn("explanation_no", next_rank).drop("segment")
    return union_all([*explanations, _compute_residuals(remaining)]).select(
        *_CHANGE_COLUMNS,
        "explanation_no",
        "segment",
        (F.col("share_of_change") * _compute_metric_delta()).alias("contribution"),
        *_SHARE_COLUMNS,
    )


def _compute_residuals(remaining: DataFrame) -> DataFrame:
    """Return the unexplained share of each change, omitting zero residuals."""
    label = F.when(F.col("explanation_no") == 1, WHOLE_SHOP).otherwise(EVERYTHING_ELSE)
    grouped = remaining.groupBy(
        *_CHANGE_COLUMNS, "explanation_no", label.alias("segment")
    )
    residuals = grouped.agg(*(F.sum(name).alias(name) for name in _SHARE_COLUMNS))
    return residuals.filter(F.round("share_of_change", 9) != 0)


def _aggregate_weekly_segments(events: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and sessions by week and finest-grained segment.

    The totals reconcile with the ISO week mart.
    """
    entity_key = F.coalesce(
        when_purchase("order_key"), when_session_start(session_key())
    )
    dimensions = F.struct(
        *(
            F.coalesce(name, F.lit(_MISSING_LABEL)).alias(name)
            for name in _EVENT_DIMENSIONS
        )
    )
    # Assign an order or session with conflicting dimensions to one segment so it is counted once.
    entities = (
        filter_event(events, PURCHASE, SESSION_START)
        .groupBy(
            week_start().alias("week_start_date"),
            "event_name",
            USER,
            entity_key.alias("unit"),
            F.when(entity_key.isNull(), dimensions),
        )
        .agg(
            F.min(dimensions).alias("tracked"),
            F.sum(when_purchase(exact("purchase_revenue"))).alias("revenue"),
        )
    )
    users = entities.groupBy("week_start_date", USER, "tracked").agg(
        F.sum("revenue").alias("revenue"),
        F.count(when_purchase("unit")).alias("orders"),
        F.count(when_session_start("unit")).alias("sessions"),
    )
    customer_type = (
        F.when(F.isnull(USER), "anonymous")
        .when(F.col("first_purchase_date") < F.col("week_start_date"), "returning")
        .otherwise("new")
    )
    classified = join_first_purchase(users, events, "left").withColumn(
        "customer_type", customer_type
    )
    # Keep weeks with no purchases or session starts so they are compared as zero-revenue weeks.
    weeks = events.select(week_start().alias("week_start_date")).distinct()
    return (
        union_all([classified.select("*", "tracked.*"), weeks])
        .fillna(_MISSING_LABEL, DIMENSIONS)
        .groupBy("week_start_date", *DIMENSIONS)
        .agg(*(total(name).alias(name) for name in _MEASURE_COLUMNS))
    )


def _compute_contributions(weekly_segments: DataFrame) -> DataFrame:
    """Compute each finest-grained segment's share of the week-over-week change and the baseline."""
    aligned_weeks = union_all(
        weekly_segments.select(
            F.date_add("week_start_date", offset_days).alias("week_start_date"),
            *DIMENSIONS,
            *(F.col(name).alias(f"{name}_{period}") for name in _MEASURE_COLUMNS),
            F.abs("revenue").alias(f"turnover_{period}"),
        )
        for period, offset_days in (("before", 7), ("after", 0))
    )
    value_columns = aligned_weeks.drop("week_start_date", *DIMENSIONS).columns
    has_both_weeks = (F.count("orders_before") > 0) & (F.count("orders_after") > 0)
    sums = F.struct(*(total(name).cast("double").alias(name) for name in value_columns))
    segments = aligned_weeks.groupBy("week_start_date", *DIMENSIONS).agg(
        sums.alias("own")
    )
    weeks = (
        aligned_weeks.groupBy("week_start_date")
        .agg(sums.alias("all"), has_both_weeks.alias("comparable"))
        .filter("comparable")
    )
    segment, overall = F.col("own"), F.col("all")
    metrics = F.array(
        _compute_revenue_contribution(segment, overall),
        _compute_conversion_contribution(segment, overall),
    )
    changes = null_safe_join(segments, weeks, ["week_start_date"]).select(
        "week_start_date", *DIMENSIONS, F.inline(metrics)
    )
    return changes.filter(_compute_metric_delta() != 0).select(
        *_CHANGE_COLUMNS,
        *DIMENSIONS,
        safe_divide("contribution", _compute_metric_delta()).alias("share_of_change"),
        "share_of_base",
    )


def _compute_revenue_contribution(segment: Column, overall: Column) -> Column:
    return F.struct(
        F.lit("gross_revenue").alias("metric"),
        overall["revenue_before"].alias("value_before"),
        overall["revenue_after"].alias("value_after"),
        (segment["revenue_after"] - segment["revenue_before"]).alias("contribution"),
        safe_divide(segment["turnover_before"], overall["turnover_before"]).alias(
            "share_of_base"
        ),
    )


def _compute_conversion_contribution(segment: Column, overall: Column) -> Column:
    """Compute a segment's contribution from the change in its excess orders.

    Excess orders are those beyond what the previous week's overall conversion rate predicts. This
    captures both the rate effect (its own conversion rate) and the mix effect (its traffic share).
    """

    def overall_rate(period: str) -> Column:
        return safe_divide(
            100 * overall[f"orders_{period}"], overall[f"sessions_{period}"]
        )

    def excess_rate(period: str) -> Column:
        excess = (
            100 * segment[f"orders_{period}"]
            - overall_rate("before") * segment[f"sessions_{period}"]
        )
        return safe_divide(excess, overall[f"sessions_{period}"])

    return F.struct(
        F.lit("conversion_rate_pct").alias("metric"),
        overall_rate("before").alias("value_before"),
        overall_rate("after").alias("value_after"),
        (excess_rate("after") - excess_rate("before")).alias("contribution"),
        safe_divide(segment["sessions_before"], overall["sessions_before"]).alias(
            "share_of_base"
        ),
    )


def _select_best_segments(contributions: DataFrame) -> DataFrame:
    """Select the ``segment`` whose share of each change most exceeds its share of the baseline.

    A null dimension in ``segment`` matches any value.
    """
    grouping_sets = [
        [*_CHANGE_COLUMNS, *subset]
        for size in range(1, len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    segments = contributions.groupingSets(
        grouping_sets, *_CHANGE_COLUMNS, *DIMENSIONS
    ).agg(*(F.sum(name).alias(name) for name in _SHARE_COLUMNS))
    # Round so that segments covering the same rows tie, then break ties by fewest dimensions.
    excess = F.round(F.col("share_of_change") - F.col("share_of_base"), 9)
    num_dims = F.array_size(F.array_compact(F.array(*DIMENSIONS)))
    sort_key = F.struct(
        -excess, num_dims, F.struct(*DIMENSIONS).alias("segment"), *_SHARE_COLUMNS
    )
    best = (
        segments.filter(excess > 0)
        .groupBy(*_CHANGE_COLUMNS)
        .agg(F.min(sort_key).alias("best"))
    )
    return best.select(
        *_CHANGE_COLUMNS, *(f"best.{name}" for name in ("segment", *_SHARE_COLUMNS))
    )


def _matches_segment() -> Column:
    matches = (
        F.coalesce(F.col("segment")[name], name) == F.col(name) for name in DIMENSIONS
    )
    return reduce(operator.and_, matches)


def _compute_metric_delta() -> Column:
    return F.col("value_after") - F.col("value_before")
