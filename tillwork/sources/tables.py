"""Helpers for reading and writing tables and registering views."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.functions.days import DayRange
from tillwork.sources import files

_CURRENT_PARTITION = "build=current"


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the top-level column names of a DDL schema, in order."""
    return tuple(StructType.fromDDL(schema).names)


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.inline(F.array().cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


def create_strict_reader(
    spark: SparkSession, schema: str, file_format: str
) -> DataFrameReader:
    """Create a reader that fails on corrupt or missing data, regardless of session settings."""
    reader = spark.read.format(file_format).schema(schema)
    return reader.options(
        mode="FAILFAST", ignoreCorruptFiles=False, ignoreMissingFiles=False
    )


def read_table(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory, partitioned or not, with the schema's types and column order."""
    return (
        create_strict_reader(spark, schema, file_format)
        .load(path)
        .select(*column_names(schema))
    )


def filter_by_date_range(events_df: DataFrame, date_range: DayRange) -> DataFrame:
    """Filter events to an inclusive date range. The predicate allows partition pruning."""
    return events_df.filter(
        F.col("event_date").between(date_range.start, date_range.end)
    )


def filter_by_dates(events_df: DataFrame, dates: Iterable[str]) -> DataFrame:
    """Filter events to the given dates. The predicate allows partition pruning."""
    return events_df.filter(F.col("event_date").isin(sorted(dates)))


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temp view, without materializing it, and return it."""
    df.createOrReplaceTempView(name)
    return df


def overwrite_table(df: DataFrame, path: str) -> None:
    """Overwrite an entire table. The old data stays readable until all new files are written.

    The table is stored as a single partition, which Spark stages and then moves into place.
    """
    spark, (partition_col, _, partition_value) = (
        df.sparkSession,
        _CURRENT_PARTITION.partition("="),
    )
    previous_files = files.list_child_names(spark, get_current_partition_path(path))
    writer = df.withColumn(partition_col, F.lit(partition_value)).write.partitionBy(
        partition_col
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    # Dynamic overwrite is a no-op for an empty DataFrame, so clear the partition explicitly.
    if (
        files.list_child_names(spark, get_current_partition_path(path))
        == previous_files
    ):
        df.limit(0).write.parquet(get_current_partition_path(path), mode="overwrite")


def get_current_partition_path(path: str) -> str:
    """Return the partition path ``overwrite_table`` writes to. It exists after a successful write."""
    return f"{path}/{_CURRENT_PARTITION}"
