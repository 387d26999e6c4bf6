"""Input table readers. Each table is a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

from tillwork import schemas
from tillwork.operators.events import stage_events
from tillwork.sources.tables import read_table


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested source table, with one row per delivered event."""
    return read_table(
        spark, table_path(data_dir, "shop_events"), schemas.SHOP_EVENTS_SCHEMA
    )


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat landing table populated by previous loads."""
    return read_table(
        spark, table_path(data_dir, "raw_events"), schemas.RAW_EVENTS_SCHEMA
    )


def read_cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and apply the cleaning step."""
    return stage_events(raw_events(spark, data_dir))


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intraday export, with one JSON string per line."""
    return read_table(
        spark, table_path(data_dir, "event_feed"), schemas.EVENT_FEED_SCHEMA
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the date ranges that operators requested to load, exactly as entered."""
    return read_table(
        spark, table_path(data_dir, "load_requests"), schemas.LOAD_REQUESTS_SCHEMA
    )


def experiment_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiment variant definitions."""
    return read_table(
        spark, table_path(data_dir, "experiment_variants"), schemas.VARIANTS_SCHEMA
    )


def experiment_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exposure log, with one row per logged exposure of a user to a variant."""
    return read_table(
        spark, table_path(data_dir, "experiment_exposures"), schemas.EXPOSURES_SCHEMA
    )
