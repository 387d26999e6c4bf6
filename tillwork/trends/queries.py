"""Segment and trend queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import inputs
from tillwork.trends import explain, segments, series


def monthly_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's KPIs by month and traffic channel."""
    return segments.monthly_channel_metrics(inputs.read_cleaned_events(spark, data_dir))


def segment_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of visitors, sessions, orders and revenue by device, country and medium."""
    return segments.segment_kpi_cube(inputs.read_cleaned_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active users, with trailing buyers and revenue."""
    return series.rolling_active_users(inputs.read_cleaned_events(spark, data_dir))


def weekly_country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's week-over-week growth, running total and share of revenue."""
    return series.weekly_country_growth(inputs.read_cleaned_events(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a device category's revenue deviates sharply from its trailing median."""
    return series.revenue_anomalies(inputs.read_cleaned_events(spark, data_dir))


def explain_kpi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that best explain each weekly change in revenue and conversion rate."""
    return explain.explain_kpi_change(inputs.read_cleaned_events(spark, data_dir))
