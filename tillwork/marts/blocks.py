"""Standalone KPI aggregations over cleaned events, for arbitrary grouping keys.

The marts compute all KPIs together. Each aggregation here scans and shuffles only the data it
needs, which is cheaper when querying a single KPI. Every group in the input is preserved.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.events import (
    PURCHASE,
    USER,
    when_purchase,
    when_session_start,
    session_key,
)
from tillwork.functions.numbers import avg_order_value, exact, round_amount, total
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.joins import null_safe_join


def revenue(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute gross revenue, refunds and net revenue from purchases for each group."""
    refund_amount = total(when_purchase(exact("refund_value")))
    return events.groupBy(*keys).agg(
        round_amount(_gross_revenue()).alias("gross_revenue"),
        round_amount(refund_amount).alias("refund_amount"),
        round_amount(_gross_revenue() - refund_amount).alias("net_revenue"),
    )


def orders(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct orders per group."""
    return events.groupBy(*keys).agg(_order_count().alias("total_orders"))


def average_order_value(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute gross revenue per distinct order for each group."""
    aov = avg_order_value(_gross_revenue(), _order_count())
    return events.groupBy(*keys).agg(aov.alias("avg_order_value"))


def sessions(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct sessions with a start event per group."""
    session_count = F.count_distinct(when_session_start(session_key()))
    return events.groupBy(*keys).agg(session_count.alias("total_sessions"))


def unique_customers(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct buyers per group."""
    return events.groupBy(*keys).agg(
        F.count_distinct(when_purchase(USER)).alias("unique_customers")
    )


def filter_known_user_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null user ID."""
    return filter_not_null(filter_event(events, PURCHASE), USER)


def first_purchase(events: DataFrame) -> DataFrame:
    """Return each buyer's first purchase date across all loaded history."""
    first_purchase_date = F.min("event_date").alias("first_purchase_date")
    return filter_known_user_purchases(events).groupBy(USER).agg(first_purchase_date)


def join_first_purchase(
    df: DataFrame, events: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each user's first purchase date, computed from ``events``, onto ``df``."""
    return null_safe_join(df, first_purchase(events), [USER], how)


def count_new_and_returning_buyers(
    events: DataFrame, period_col: str, to_period: Callable[[str], Column]
) -> DataFrame:
    """Count buyers per period as new (first purchase in that period) or returning."""
    buyer_periods = (
        filter_known_user_purchases(events)
        .select(to_period("event_date").alias(period_col), USER)
        .distinct()
    )
    is_new = to_period("first_purchase_date") == F.col(period_col)
    return (
        join_first_purchase(buyer_periods, events)
        .groupBy(period_col)
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
        )
    )


def join_metrics(
    join_key: str, base_df: DataFrame, *metric_dfs: DataFrame
) -> DataFrame:
    """Left-join each metric DataFrame onto ``base_df``. Missing metrics are null."""
    for metric_df in metric_dfs:
        base_df = base_df.join(metric_df, join_key, "left")
    return base_df


def _gross_revenue() -> Column:
    return total(when_purchase(exact("purchase_revenue")))


def _order_count() -> Column:
    return F.count_distinct(when_purchase("order_key"))
