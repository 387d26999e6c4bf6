"""Order facts and customer value metrics computed from cleaned events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.events import USER, when_purchase, when_session_start, order_key
from tillwork.functions.numbers import exact, floor_div
from tillwork.marts.blocks import filter_known_user_purchases
from tillwork.operators.calendar import last_day
from tillwork.operators.events import filter_not_null
from tillwork.operators.joins import null_safe_join
from tillwork.operators.ordered import last_non_null, event_time_window, running_sum
from tillwork.operators.ranking import compute_cumulative_weights
from tillwork.sources.scratch import materialize


def order_facts(events: DataFrame) -> DataFrame:
    """Return one row per order with its monetary amounts and per-buyer sequence number."""
    purchases = filter_not_null(filter_known_user_purchases(events), "event_timestamp")
    aggregations = {
        "order_date": F.min("event_date"),
        "row_count": F.count("*"),
        "revenue": F.sum("purchase_revenue"),
        "refund": F.sum("refund_value"),
        "tax": F.sum("tax_value"),
        "shipping": F.sum("shipping_value"),
        "transaction_id": F.min("transaction_id"),
    }
    orders = purchases.groupBy(USER, "event_timestamp").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    order_history = event_time_window(USER).with_preceding(
        orders,
        earlier_orders=running_sum(F.lit(1)),
        previous_date=last_non_null("order_date"),
    )
    return order_history.select(
        order_key().alias("order_key"),
        USER,
        *aggregations,
        (F.col("earlier_orders") + 1).alias("order_number"),
        F.datediff("order_date", "previous_date")
        .cast("long")
        .alias("days_since_previous"),
    )


def customer_lifetime_summary(events: DataFrame) -> DataFrame:
    """Return each buyer's first visit, first and last purchase, orders, sessions and revenue."""
    pre_aggregated = (
        filter_not_null(events, USER)
        .groupBy(
            USER,
            when_purchase("event_date").alias("purchase_date"),
            when_purchase("event_timestamp").alias("ordered_at"),
            when_session_start("session_id").alias("started_session"),
        )
        .agg(
            F.min("event_date").alias("seen"),
            F.sum(when_purchase(exact("purchase_revenue"))).alias("gross"),
            F.sum(when_purchase(exact("refund_value"))).alias("refund"),
        )
    )
    first_seen = F.min("seen")
    first_purchase = F.min("purchase_date")
    users = pre_aggregated.groupBy(USER).agg(
        first_seen.alias("first_seen_date"),
        first_purchase.alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.datediff(first_purchase, first_seen)
        .cast("long")
        .alias("days_to_first_purchase"),
        F.count_distinct("purchase_date").alias("purchase_days"),
        F.count_distinct("ordered_at").alias("total_orders"),
        F.count_distinct("started_session").alias("total_sessions"),
        F.sum("gross").cast("double").alias("gross_revenue"),
        (F.sum("gross") - F.sum("refund")).cast("double").alias("net_revenue"),
    )
    return filter_not_null(users, "first_purchase_date")


def rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles based on the share of buyers ranked strictly lower, so ties share a score.
    """
    buyers = (
        filter_known_user_purchases(events)
        .groupBy(USER)
        .agg(
            F.max("event_date").alias("last_purchase"),
            F.count_distinct("event_timestamp").alias("frequency"),
            F.sum(exact("purchase_revenue")).alias("monetary"),
        )
    )
    recency = (
        F.datediff(last_day(events), "last_purchase").cast("long").alias("recency_days")
    )
    scored_df = buyers = materialize(
        buyers.select(USER, recency, "frequency", "monetary")
    )
    score = floor_div(F.col("ahead") * 5, buyers.count()) + 1
    for score_col, metric_col, descending in (
        ("r_score", "recency_days", True),
        ("f_score", "frequency", False),
        ("m_score", "monetary", False),
    ):
        ranked_df = compute_cumulative_weights(
            buyers, metric_col, descending=descending
        )
        scored_df = null_safe_join(
            scored_df,
            ranked_df.select(metric_col, score.alias(score_col)),
            [metric_col],
        )
    return scored_df.withColumn("monetary", F.col("monetary").cast("double"))
