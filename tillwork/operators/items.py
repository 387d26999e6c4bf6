"""Explode nested events into line items and filter them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.events import PURCHASE
from tillwork.functions.items import normalize_category, reject_reason
from tillwork.operators.events import filter_event


def explode_items(events: DataFrame, *event_cols: Column | str) -> DataFrame:
    """Return one row per line item with ``event_cols``, a 1-based ``line_no`` and the item fields.

    Events with a null or empty ``items`` array produce no rows.
    """
    events = events.select(*event_cols, "items")
    col_names = events.columns[:-1]
    line_items = events.select(
        *col_names, F.posexplode("items").alias("position", "item")
    )
    return line_items.select(
        *col_names, (F.col("position") + 1).cast("long").alias("line_no"), "item.*"
    )


def product_lines(events: DataFrame, *event_cols: Column | str) -> DataFrame:
    """Return line items with a non-null ``item_id``, across all event types."""
    return explode_items(events, *event_cols).filter("item_id IS NOT NULL")


def filter_valid_items(line_items: DataFrame) -> DataFrame:
    """Keep line items that have an id, a valid name and positive revenue."""
    return line_items.filter(reject_reason().isNull())


def sold_lines(events: DataFrame, *event_cols: Column | str) -> DataFrame:
    """Return the valid purchase line items used for product revenue, with normalized categories."""
    line_items = filter_valid_items(
        explode_items(filter_event(events, PURCHASE), *event_cols)
    )
    return line_items.withColumn("item_category", normalize_category())
