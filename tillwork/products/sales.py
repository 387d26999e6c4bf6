"""Product revenue rankings and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import parse_day, week_start
from tillwork.functions.numbers import exact, safe_divide
from tillwork.operators.items import sold_lines
from tillwork.operators.joins import null_safe_join
from tillwork.operators.ranking import compute_cumulative_weights
from tillwork.sources.scratch import materialize


def weekly_category_leaders(source: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products by revenue per category and week, including ties, with their share.

    Spark also applies the rank limit before the window's shuffle, so a skewed category sends only
    each map task's local top N to the task that ranks it.
    """
    group_keys = ["week_start_date", "item_category"]
    sales = (
        sold_lines(source, week_start(parse_day()).alias("week_start_date"))
        .groupBy(*group_keys, "item_id")
        .agg(F.sum(exact("item_revenue")).alias("revenue"))
    )
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("revenue")))
    top_products = sales.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    totals = sales.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    return null_safe_join(top_products, totals, group_keys).select(
        *group_keys,
        "item_id",
        F.col("revenue").cast("double"),
        F.col("rank").cast("long").alias("revenue_rank"),
        (100 * safe_divide("revenue", "total")).alias("share_pct"),
    )


def product_abc_classes(
    source: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products."""
    products = materialize(
        sold_lines(source)
        .groupBy("item_id")
        .agg(F.sum(exact("item_revenue")).alias("revenue"))
    )
    total_revenue = products.agg(F.sum("revenue")).scalar()
    preceding_revenue = F.col("ahead")
    abc_class = (
        F.when(
            (preceding_revenue == 0)
            | (preceding_revenue * 100 < total_revenue * a_percent),
            "A",
        )
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    cumulative_revenue = compute_cumulative_weights(
        products, "revenue", weight=F.col("revenue")
    )
    return null_safe_join(products, cumulative_revenue, ["revenue"]).select(
        "item_id",
        F.col("revenue").cast("double"),
        safe_divide(preceding_revenue + F.col("tied"), total_revenue).alias(
            "running_share"
        ),
        abc_class.alias("abc_class"),
    )
