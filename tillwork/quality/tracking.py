"""Audit tracking data for missing values, duplicates, parameter usage and revenue discrepancies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import parse_day
from tillwork.functions.events import (
    PURCHASE,
    USER,
    is_placeholder,
    is_event,
    when_purchase,
    order_key,
)
from tillwork.functions.items import normalize_category, reject_reason
from tillwork.functions.numbers import exact, total, zero_fill
from tillwork.operators.events import EVENT_KEY, filter_event, flatten_structs
from tillwork.operators.items import explode_items
from tillwork.operators.joins import null_safe_join
from tillwork.quality.gate import check_unique
from tillwork.sources.scratch import materialize

# The landing table columns that the metrics depend on.
PROFILED_COLUMNS = (
    "event_timestamp",
    USER,
    "session_id",
    "session_engaged",
    "traffic_source",
    "traffic_medium",
    "transaction_id",
    "purchase_revenue",
    "device_category",
    "country",
)

# Maximum absolute difference at which two amounts still match, as an exact decimal literal.
_TOLERANCE = "0.01"


def check_not_null(
    df: DataFrame,
    columns: Sequence[str] = PROFILED_COLUMNS,
    group_by: Sequence[str] = ("event_name",),
) -> DataFrame:
    """Count nulls and placeholder strings per column and group in a single pass."""
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        placeholder = is_placeholder(name) if dtypes[name] == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(placeholder).alias("placeholder_count"),
        )

    groups = df.groupBy(*group_by).agg(
        F.array(*map(profile_column, columns)).alias("profiles")
    )
    return groups.select(*group_by, F.inline("profiles")).withColumn(
        "passed", F.col("null_count") == 0
    )


def check_unique_events(raw: DataFrame) -> DataFrame:
    """Find duplicate events and show whether they come from repeated loads or from the source.

    Duplicates are rare, so a first pass over key hashes narrows the comparison to candidate rows.
    """
    content_columns = [
        name for name in raw.columns if name not in (*EVENT_KEY, "ingested_at")
    ]
    hashed = raw.withColumn("hash", F.xxhash64(*EVENT_KEY))
    duplicate_hashes = materialize(check_unique(hashed, ["hash"]).select("hash"))
    candidates = null_safe_join(hashed, duplicate_hashes, ["hash"], "left_semi")
    records = candidates.select(
        *EVENT_KEY, "ingested_at", F.struct(*content_columns).alias("content")
    )
    load_and_variant_counts = records.groupingSets(
        [[*EVENT_KEY, "ingested_at"], [*EVENT_KEY, "content"]], *records.columns
    ).count()
    rows_in_load = F.when(F.isnull("content"), F.col("count"))
    event_counts = load_and_variant_counts.groupBy(*EVENT_KEY).agg(
        F.sum(rows_in_load).alias("row_count"),
        F.count(rows_in_load).alias("load_count"),
        F.count("content").alias("variant_count"),
        F.max(rows_in_load).alias("most_in_one_load"),
    )
    return event_counts.filter("row_count > 1")


def event_param_catalog(source: DataFrame) -> DataFrame:
    """Profile each parameter key per event name: occurrences, value types and duplicates."""
    # Sorting makes equal keys adjacent, so duplicates can be detected from the preceding entries.
    params = F.sort_array(F.array_compact("event_params")).alias("params")
    events = source.select("event_name", parse_day().alias("day"), params)
    entries = events.select("*", F.posexplode("params").alias("position", "entry"))

    def matches_previous_key(offset: int) -> Column:
        previous_key = F.get("params", F.col("position") - offset)["key"]
        return (F.col("position") >= offset) & previous_key.eqNullSafe(
            F.col("entry.key")
        )

    counts = {
        "entry_count": F.count("*"),
        "event_count": F.count_if(~matches_previous_key(1)),
        "repeated_count": F.count_if(
            matches_previous_key(1) & ~matches_previous_key(2)
        ),
        "string_count": F.count("entry.value.string_value"),
        "int_count": F.count("entry.value.int_value"),
    }
    value_stats = entries.groupBy(
        "event_name",
        F.col("entry.key").alias("param_key"),
        F.col("entry.value.string_value").alias("text"),
    ).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    return value_stats.groupBy("event_name", "param_key").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("text").alias("distinct_strings"),
        F.max(F.length("text")).cast("long").alias("longest_string"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def purchase_item_lines(source: DataFrame) -> DataFrame:
    """Return all purchased line items, with a reject reason for those the product mart drops."""
    purchases = filter_event(source, PURCHASE)
    order_columns = (parse_day().alias("event_date"), order_key().alias("order_key"))
    line_items = explode_items(purchases, *order_columns)
    return line_items.withColumns(
        {"item_category": normalize_category(), "reject_reason": reject_reason()}
    )


def audit_transaction_ids(events: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs in cleaned purchases and the revenue they may double-count."""
    purchases = filter_event(events, PURCHASE).filter(~is_placeholder("transaction_id"))
    orders = purchases.groupBy("transaction_id", USER, "event_timestamp").agg(
        F.count("*").alias("rows"),
        F.sum(exact("purchase_revenue")).alias("revenue"),
        F.max("purchase_revenue").alias("largest"),
    )
    user_count = F.count_distinct(USER)
    order_count = F.count(order_key())
    duplicate_type = (
        F.when(user_count > 1, "shared")
        .when(order_count > 1, "refired")
        .otherwise("repeated")
    )
    transactions = orders.groupBy("transaction_id").agg(
        F.sum("rows").alias("row_count"),
        user_count.alias("user_count"),
        order_count.alias("order_count"),
        duplicate_type.alias("verdict"),
        F.sum("revenue").cast("double").alias("counted_revenue"),
        (F.sum("revenue") - exact(F.max("largest")))
        .cast("double")
        .alias("excess_revenue"),
    )
    return transactions.filter("row_count > 1")


def reconcile_order_items(source: DataFrame) -> DataFrame:
    """Split daily purchase revenue into valid items, dropped items and an unexplained remainder."""

    def sum_item_revenue(items: Column) -> Column:
        def add_revenue(acc: Column, item: Column) -> Column:
            return exact(acc + exact(zero_fill(item["item_revenue"])))

        return zero_fill(F.aggregate(items, exact(F.lit(0)), add_revenue))

    valid_items = F.filter("items", lambda item: reject_reason(item.getField).isNull())
    purchases = filter_event(source, PURCHASE).select(
        parse_day().alias("event_date"),
        exact(zero_fill("ecommerce.purchase_revenue")).alias("paid"),
        sum_item_revenue(F.col("items")).alias("listed"),
        sum_item_revenue(valid_items).alias("valid"),
        (zero_fill(F.array_size("items")) > 0).alias("has_items"),
    )
    is_mismatched = F.abs(F.col("paid") - F.col("listed")) > F.expr(_TOLERANCE)
    return purchases.groupBy("event_date").agg(
        F.count("*").alias("purchase_rows"),
        F.sum("paid").cast("double").alias("event_revenue"),
        F.sum("valid").cast("double").alias("valid_item_revenue"),
        (F.sum("listed") - F.sum("valid")).cast("double").alias("dropped_item_revenue"),
        (F.sum("paid") - F.sum("listed")).cast("double").alias("unexplained_revenue"),
        F.count_if(~F.col("has_items")).alias("rows_without_items"),
        F.count_if(F.col("has_items") & is_mismatched).alias("mismatched_rows"),
    )


def match_refunds(source: DataFrame) -> DataFrame:
    """Match standalone refund events, which the marts ignore, to their original purchases.

    A transaction's refund rows with the same timestamp and amount are deduplicated as redeliveries.
    """
    events = flatten_structs(filter_event(source, PURCHASE, "refund"))
    is_refund = is_event("refund")
    deduplicated = (
        events.filter(~is_placeholder("transaction_id"))
        .groupBy(
            "transaction_id",
            "event_name",
            F.when(is_refund, F.col("event_timestamp")).alias("refunded_at"),
            F.when(is_refund, F.col("refund_value")).alias("amount"),
        )
        .agg(
            F.min(parse_day()).alias("day"),
            F.max(zero_fill("purchase_revenue")).alias("paid"),
        )
    )
    refunds = deduplicated.groupBy("transaction_id").agg(
        F.count_if(is_refund).alias("refund_count"),
        total(exact("amount")).alias("refunded"),
        F.min(F.when(is_refund, F.col("day"))).alias("first_refund_date"),
        F.min(when_purchase("day")).alias("purchase_date"),
        exact(F.max(when_purchase("paid"))).alias("paid"),
    )
    difference = F.col("refunded") - F.col("paid")
    status = (
        F.when(F.isnull("paid"), "orphan")
        .when(F.abs(difference) <= F.expr(_TOLERANCE), "full")
        .when(difference < 0, "partial")
        .otherwise("excess")
    )
    return refunds.filter("refund_count > 0").withColumns(
        {
            "refunded": F.col("refunded").cast("double"),
            "paid": F.col("paid").cast("double"),
            "days_to_refund": F.datediff("first_refund_date", "purchase_date").cast(
                "long"
            ),
            "status": status,
        }
    )
