"""Entry points that run the product analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import inputs
from tillwork.products import baskets, history, interest, sales


def weekly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and week."""
    return sales.weekly_category_leaders(inputs.shop_events(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative revenue share."""
    return sales.product_abc_classes(inputs.shop_events(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who viewed each product, added it to their cart and purchased it."""
    return interest.product_conversion(inputs.shop_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's abandoned cart items."""
    return interest.cart_abandonment(inputs.shop_events(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over product page transitions."""
    return interest.product_browse_rank(inputs.shop_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their validity periods."""
    return history.product_price_history(inputs.shop_events(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and most frequent category for each item ID."""
    return history.product_dimension(inputs.shop_events(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together, with confidence and lift, for cross-selling."""
    return baskets.basket_pairs(inputs.shop_events(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size as candidates for product bundles."""
    return baskets.frequent_item_sets(inputs.shop_events(spark, data_dir))
