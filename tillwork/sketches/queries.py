"""Approximate queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import inputs
from tillwork.sketches import audiences, distributions
from tillwork.sources.scratch import materialize


def approx_visitor_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors and sessions by day, week, month and all time from stored daily sketches."""
    daily_sketches = materialize(
        audiences.daily_sketches(inputs.read_cleaned_events(spark, data_dir))
    )
    return audiences.visitor_rollups(daily_sketches)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many visitors each pair of traffic sources has in common."""
    return audiences.channel_overlap(inputs.read_cleaned_events(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and tail order values, which the mean does not capture."""
    return distributions.order_value_quantiles(
        inputs.read_cleaned_events(spark, data_dir)
    )


def approx_most_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's most viewed products without counting views for the entire catalog."""
    return distributions.most_viewed_products(inputs.shop_events(spark, data_dir))
