"""Product dimension and price history, derived from the item attributes in events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import parse_day
from tillwork.functions.items import UNCATEGORIZED, clean_item_category, clean_item_name
from tillwork.operators.items import product_lines


def product_price_history(source: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from each product's modal daily price (lowest on ties)."""
    lines = product_lines(source, parse_day().alias("day")).filter("price > 0")
    modal_price = F.min(F.struct(-F.col("count"), "price"))["price"]
    daily_prices = (
        lines.groupBy("item_id", "day", "price")
        .count()
        .groupBy("item_id", "day")
        .agg(modal_price.alias("price"))
    )
    item_window = Window.partitionBy("item_id").orderBy("day")
    price_changes = daily_prices.withColumns(
        {
            "changed": ~F.equal_null("price", F.lag("price").over(item_window)),
            "number": F.row_number().over(item_window),
            "past_last": F.count("*").over(Window.partitionBy("item_id")) + 1,
        }
    ).filter("changed")
    next_row_number = F.coalesce(F.lead("number").over(item_window), "past_last")
    return price_changes.select(
        "item_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(item_window).alias("valid_to"),
        "price",
        (next_row_number - F.col("number")).alias("days_observed"),
    )


def product_dimension(source: DataFrame) -> DataFrame:
    """Return each item's latest name and most frequent category, with distinct counts of both."""
    latest_first = (-F.unix_date("last_day"), -F.col("last_day_lines"))
    category = best_label("category", -F.col("lines"))
    return (
        product_labels(source)
        .groupBy("item_id")
        .agg(
            best_label("name", *latest_first).alias("item_name"),
            F.coalesce(category, F.lit(UNCATEGORIZED)).alias("item_category"),
            F.count("name").alias("name_count"),
            F.count("category").alias("category_count"),
            F.min("first_day").alias("first_seen_date"),
            F.max("last_day").alias("last_seen_date"),
        )
    )


def product_labels(source: DataFrame) -> DataFrame:
    """Return one row per item ID and valid ``name``, and one per item ID and valid ``category``.

    Each row has a line item count (``lines``), ``first_day``, ``last_day`` and the count on that
    last day. Line items without a valid label are counted in rows where both labels are null.
    """
    lines = product_lines(source, parse_day().alias("day")).select(
        "item_id",
        "day",
        clean_item_name().alias("name"),
        clean_item_category().alias("category"),
    )
    daily_counts = lines.groupingSets(
        [["item_id", "day", "name"], ["item_id", "day", "category"]], *lines.columns
    ).count()
    return daily_counts.groupBy("item_id", "name", "category").agg(
        F.sum("count").alias("lines"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max_by("count", "day").alias("last_day_lines"),
    )


def best_label(label_col: str, *order_by: Column) -> Column:
    """Aggregate to the first non-null label by ``order_by``, choosing the smallest label on ties."""
    return F.min(F.when(F.isnotnull(label_col), F.struct(*order_by, label_col)))[
        label_col
    ]
