"""The product mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import DEFAULT_RANGE, DayRange
from tillwork.functions.numbers import exact, round_amount, rounded_ratio
from tillwork.operators.items import sold_lines
from tillwork.operators.ranking import with_ranks
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import filter_by_date_range

PRODUCT_KEY = ["item_id", "item_name", "item_category"]


def product_totals(line_items: DataFrame) -> DataFrame:
    """Aggregate revenue, quantity, line count and unweighted mean price by id, name and category."""
    return line_items.groupBy(*PRODUCT_KEY).agg(
        round_amount(F.sum(exact("item_revenue"))).alias("total_revenue"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.count("*").alias("total_transactions"),
        rounded_ratio(F.sum(exact("price")), F.count("price")).alias("avg_price"),
    )


def top_products(
    shop_events: DataFrame, date_range: DayRange = DEFAULT_RANGE
) -> DataFrame:
    """Rank all products sold in the date range by revenue and by quantity, with no top-N limit.

    Reads the nested source because the landing table has no line items.
    """
    totals = materialize(
        product_totals(sold_lines(filter_by_date_range(shop_events, date_range)))
    )
    return with_ranks(
        totals, revenue_rank="total_revenue", quantity_rank="total_quantity_sold"
    )
