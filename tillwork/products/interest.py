"""Product engagement: view-to-purchase conversion, cart abandonment and browsing PageRank."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import HOUR
from tillwork.functions.events import PURCHASE, USER, is_event, session_id
from tillwork.functions.numbers import floor_div, safe_divide, total
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.graphs import pagerank
from tillwork.operators.items import product_lines
from tillwork.operators.joins import union_all
from tillwork.operators.ordered import event_time_window
from tillwork.sources.scratch import materialize

VIEW, CART = "view_item", "add_to_cart"


def product_conversion(
    source: DataFrame, conversion_window: int = 168 * HOUR
) -> DataFrame:
    """Count users per product who viewed, added to cart, purchased and converted within the window.

    Events are grouped into time buckets of length ``conversion_window``. A view converts through a
    later purchase in the same bucket or an early one in the next, so only each bucket's first and
    last timestamps are needed. This avoids joining views to purchases.
    """
    buckets = (
        _user_product_lines(source, VIEW, CART, PURCHASE)
        .groupBy(
            "item_id",
            USER,
            floor_div("event_timestamp", conversion_window).alias("slot"),
        )
        .agg(
            F.min(_event_timestamp_if(VIEW)).alias("first_view"),
            F.max(_event_timestamp_if(VIEW)).alias("last_view"),
            F.min(_event_timestamp_if(PURCHASE)).alias("first_purchase"),
            F.max(_event_timestamp_if(PURCHASE)).alias("last_purchase"),
            F.bool_or(is_event(CART)).alias("carted"),
        )
    )
    previous_view = F.lag("last_view").over(
        Window.partitionBy("item_id", USER).orderBy("slot")
    )
    converted_in_bucket = F.col("first_view") <= F.col("last_purchase")
    converted_across_buckets = (
        F.try_subtract("first_purchase", previous_view) <= conversion_window
    )
    funnel_columns = ("last_view", "carted", "last_purchase", "converted")
    user_funnel = (
        buckets.withColumn("converted", converted_in_bucket | converted_across_buckets)
        .groupBy("item_id", USER)
        .agg(*(F.max(name).alias(name) for name in funnel_columns))
    )
    viewers = F.count("last_view")
    converted = F.count_if("converted")
    return user_funnel.groupBy("item_id").agg(
        viewers.alias("viewers"),
        F.count_if("carted").alias("carters"),
        F.count("last_purchase").alias("buyers"),
        converted.alias("converted_viewers"),
        safe_divide(100 * converted, viewers).alias("view_to_buy_pct"),
    )


def cart_abandonment(source: DataFrame) -> DataFrame:
    """Return products that users added to their carts and have not purchased since, for reminders."""
    cart_activity = (
        _user_product_lines(source, CART, PURCHASE)
        .groupBy(USER, "item_id", _event_timestamp_if(CART).alias("added_at"))
        .agg(
            F.max("price").alias("price"),
            F.max(_event_timestamp_if(PURCHASE)).alias("bought_at"),
        )
    )
    cart_items = cart_activity.groupBy(USER, "item_id").agg(
        F.max("added_at").alias("last_added_micros"),
        F.count("added_at").alias("times_added"),
        F.max_by("price", "added_at").alias("price"),
        F.max("bought_at").alias("bought_at"),
    )
    abandoned = filter_not_null(cart_items, "last_added_micros").filter(
        "bought_at IS NULL OR bought_at < last_added_micros"
    )
    return abandoned.withColumn("bought_before", F.isnotnull("bought_at")).drop(
        "bought_at"
    )


def product_browse_rank(source: DataFrame) -> DataFrame:
    """Rank viewed products by PageRank over transitions between consecutive product pages."""
    view_key = [USER, "session_id", "event_timestamp"]
    events = filter_event(source, VIEW).withColumn("session_id", session_id())
    lines = product_lines(filter_not_null(events, *view_key), *view_key)
    views = lines.select(*view_key, F.col("item_id").alias("dst")).distinct()
    transitions = event_time_window(USER, "session_id", ties=["dst"]).with_previous(
        views, src="dst"
    )
    transition_counts = materialize(
        transitions.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )

    edges = transition_counts.filter("src != dst")
    endpoints = [
        transition_counts.selectExpr(
            "dst AS node", "if(src != dst, weight, 0) AS moves_in"
        ),
        edges.selectExpr("src AS node", "weight AS moves_out"),
    ]
    weighted_degrees = (total(name).alias(name) for name in ("moves_in", "moves_out"))
    nodes = materialize(union_all(endpoints).groupBy("node").agg(*weighted_degrees))
    return nodes.join(pagerank(nodes, edges), "node").withColumnRenamed(
        "node", "item_id"
    )


def _user_product_lines(source: DataFrame, *event_names: str) -> DataFrame:
    events = filter_not_null(
        filter_event(source, *event_names), USER, "event_timestamp"
    )
    return product_lines(events, USER, "event_timestamp", "event_name")


def _event_timestamp_if(event_name: str) -> Column:
    return F.when(is_event(event_name), F.col("event_timestamp"))
