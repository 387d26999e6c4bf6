"""Column expressions for cleaning and validating line items."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.events import is_placeholder, sentinel_to_null
from tillwork.functions.numbers import zero_fill

UNCATEGORIZED = "Uncategorized"


def clean_item_name() -> Column:
    """Return the item name, or null if it is the ``(not set)`` sentinel."""
    return sentinel_to_null("item_name")


def clean_item_category() -> Column:
    """Return the item category, or null if it is a placeholder for a missing category."""
    category = F.col("item_category")
    is_missing = is_placeholder(category) | (F.lower(category) == "uncategorized items")
    return F.when(~is_missing, category)


def normalize_category() -> Column:
    """Return the item category, mapping all missing values to ``UNCATEGORIZED``."""
    return F.coalesce(clean_item_category(), F.lit(UNCATEGORIZED))


def reject_reason(get_field: Callable[[str], Column] = F.col) -> Column:
    """Return the reason a purchased line item is not a valid sale, or null if it is valid.

    For a line item still nested in an array, pass the element's ``getField``.
    """
    return (
        F.when(get_field("item_id").isNull(), "no_id")
        .when(sentinel_to_null(get_field("item_name")).isNull(), "no_name")
        .when(zero_fill(get_field("item_revenue")) <= 0, "no_revenue")
    )
