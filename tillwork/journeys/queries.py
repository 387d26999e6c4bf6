"""Entry points for running session and attribution queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import inputs
from tillwork.journeys import attribution, features, paths, sessions


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked session with its duration, engagement, channel and purchases."""
    return sessions.session_facts(inputs.read_cleaned_events(spark, data_dir))


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, engagement and revenue by landing page."""
    return sessions.landing_page_conversion(inputs.shop_events(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap to audit the tracked session IDs."""
    return sessions.sessionize_by_gap(inputs.read_cleaned_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day that reach product view, cart, checkout and purchase in order."""
    return paths.purchase_funnel(inputs.read_cleaned_events(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank distinct session paths."""
    return paths.session_paths(inputs.read_cleaned_events(spark, data_dir))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute order revenue to media using first-touch, last-touch and linear models."""
    return attribution.revenue_attribution(inputs.read_cleaned_events(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the conversions that would be lost by removing each traffic medium."""
    return attribution.markov_channel_attribution(
        inputs.read_cleaned_events(spark, data_dir)
    )


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search volume and same-session conversion rate per search term."""
    return features.search_term_conversion(inputs.shop_events(spark, data_dir))


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment variant's user conversion rate against its control."""
    return features.experiment_results(inputs.shop_events(spark, data_dir))


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion lift for experiments with logged exposures and an explicit control."""
    return features.experiment_lift(
        inputs.experiment_exposures(spark, data_dir),
        inputs.experiment_variants(spark, data_dir),
        inputs.shop_events(spark, data_dir),
    )
