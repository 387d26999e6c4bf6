"""Shared browser ID detection and identity resolution for customers with multiple IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import MINUTE, parse_day
from tillwork.functions.events import USER, event_param, when_purchase
from tillwork.functions.numbers import floor_div, total, zero_fill
from tillwork.operators.events import filter_not_null
from tillwork.operators.graphs import connected_components
from tillwork.operators.joins import null_safe_join
from tillwork.operators.ranking import exact_quantiles
from tillwork.sources.scratch import materialize


def heavy_visitors(events: DataFrame, percentile: int = 99) -> DataFrame:
    """Profile users whose cleaned event count exceeds the given percentile."""
    user_totals = materialize(
        events.groupBy(USER).agg(
            F.count("*").alias("event_count"),
            total(when_purchase("purchase_revenue")).alias("revenue"),
        )
    )
    known_users = filter_not_null(user_totals, USER)
    threshold = exact_quantiles(
        known_users, [], "event_count", {"threshold": percentile}
    ).scalar()
    heavy_users = materialize(known_users.filter(F.col("event_count") > threshold))

    minute = floor_div("event_timestamp", MINUTE).alias("minute")
    activity = null_safe_join(
        events.select(USER, "event_date", minute, "country"),
        heavy_users,
        [USER],
        "semi",
    )
    dimension_counts = activity.groupingSets(
        [[USER, "event_date"], [USER, "minute"], [USER, "country"]], *activity.columns
    ).count()
    activity_stats = dimension_counts.groupBy(USER).agg(
        F.count("event_date").alias("active_days"),
        zero_fill(F.max(F.when(F.isnotnull("minute"), F.col("count")))).alias(
            "peak_per_minute"
        ),
        F.count("country").alias("country_count"),
    )
    event_share = F.col("event_count") / user_totals.agg(F.sum("event_count")).scalar()
    return heavy_users.join(activity_stats, USER).select(
        USER,
        "event_count",
        event_share.alias("event_share"),
        *activity_stats.columns[1:],
        "revenue"
    )


def stitch_visitor_identities(source: DataFrame) -> DataFrame:
    """Resolve browser IDs in nested events to customers, linking shared logins transitively.

    The customer ID is the smallest browser ID in each connected component.
    """
    account = F.nullif(event_param("account_id", "string_value"), F.lit("")).alias(
        "account"
    )
    user_accounts = materialize(
        filter_not_null(source, USER)
        .groupBy(USER, account)
        .agg(F.min(when_purchase(parse_day())).alias("bought_on"))
    )
    logins = filter_not_null(user_accounts, "account")
    # Link each account's users to one representative to avoid generating all pairwise edges.
    representatives = logins.groupBy("account").agg(F.min(USER).alias("dst"))
    edges = null_safe_join(logins, representatives, ["account"]).select(
        F.col(USER).alias("src"), "dst"
    )
    identity_map = (
        user_accounts.groupBy(USER)
        .agg(F.min("bought_on").alias("bought_on"))
        .join(connected_components(edges).withColumnRenamed("node", USER), USER, "left")
        .withColumn("customer_id", F.coalesce("root", USER))
    )
    customers = identity_map.groupBy("customer_id").agg(
        F.count("*").alias("id_count"), F.min("bought_on").alias("first_purchase_date")
    )
    return null_safe_join(
        identity_map.select(USER, "customer_id"), customers, ["customer_id"]
    )
