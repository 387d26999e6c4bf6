"""Quantiles and heavy hitters with guaranteed error bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import month_start, parse_day, week_start
from tillwork.functions.events import USER
from tillwork.functions.numbers import exact
from tillwork.marts.blocks import filter_known_user_purchases
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.items import product_lines

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# This many counters keep the frequent-items sketch's error below 0.05% of total views.
_MAX_ITEMS_TRACKED = 6_000


def order_value_quantiles(events: DataFrame) -> DataFrame:
    """Estimate order value quantiles from cleaned events, per month and overall (null month)."""
    orders = (
        filter_not_null(filter_known_user_purchases(events), "event_timestamp")
        .groupBy(USER, "event_timestamp")
        .agg(
            month_start(F.min("event_date")).alias("month_start"),
            F.sum(exact("purchase_revenue")).cast("double").alias("value"),
        )
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return orders.rollup("month_start").agg(
        F.count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def most_viewed_products(source: DataFrame) -> DataFrame:
    """Find products with roughly 1% or more of a week's views, from nested events.

    The threshold is 0.9%, so that sketch error can never exclude a product with a true 1% share.
    """
    min_share = 0.009
    events = filter_event(source, "view_item", "view_item_list")
    views = product_lines(events, week_start(parse_day()).alias("week_start_date"))
    top_k = F.lit(int(2 / min_share))
    weekly_top_items = views.groupBy("week_start_date").agg(
        F.call_function(
            "approx_top_k", "item_id", top_k, F.lit(_MAX_ITEMS_TRACKED)
        ).alias("top"),
        F.count("*").alias("week_views"),
    )
    products = weekly_top_items.select(
        "week_start_date",
        F.inline("top").alias("item_id", "estimated_views"),
        "week_views",
    )
    return products.filter(F.col("estimated_views") >= min_share * F.col("week_views"))
