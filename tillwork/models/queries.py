"""Prediction queries over a data directory, each with a cutoff that holds out data for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import inputs
from tillwork.models import categories, customers, forecast, propensity, recommendations


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's purchase probability at session start."""
    return propensity.predict_purchase_propensity(
        inputs.read_cleaned_events(spark, data_dir)
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return customers.cluster_customers(inputs.read_cleaned_events(spark, data_dir))


def predict_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's predicted and actual spend over the next eight weeks."""
    return customers.predict_customer_spend(inputs.read_cleaned_events(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual daily revenue per device category."""
    return forecast.forecast_revenue(inputs.shop_events(spark, data_dir))


def predict_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return categories.predict_item_category(inputs.shop_events(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each buyer, excluding those they have already purchased."""
    return recommendations.recommend_products(inputs.shop_events(spark, data_dir))
