"""Customer analytics queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import inputs
from tillwork.customers import identity, retention, value


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its monetary amounts and per-buyer sequence number."""
    return value.order_facts(inputs.read_cleaned_events(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first visit, purchases, sessions and lifetime revenue."""
    return value.customer_lifetime_summary(inputs.read_cleaned_events(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores for campaign targeting."""
    return value.rfm_scores(inputs.read_cleaned_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative revenue per buyer for each weekly cohort of new buyers."""
    return retention.cohort_retention(inputs.read_cleaned_events(spark, data_dir))


def buyer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, won-back and lapsed buyers per month."""
    return retention.buyer_growth_accounting(
        inputs.read_cleaned_events(spark, data_dir)
    )


def time_to_second_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve for the time between first and second purchase dates."""
    return retention.time_to_second_purchase(
        inputs.read_cleaned_events(spark, data_dir)
    )


def heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely bots and shared IDs whose activity distorts the KPIs."""
    return identity.heavy_visitors(inputs.read_cleaned_events(spark, data_dir))


def stitch_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map browser IDs to customers so that a second device is not counted as a new customer."""
    return identity.stitch_visitor_identities(inputs.shop_events(spark, data_dir))
