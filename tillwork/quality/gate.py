"""Data quality checks that marts must pass before they are published."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.marts.catalog import Mart

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


def check_unique(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def check_row_count(df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Return one row with the ``row_count`` and a ``passed`` flag for meeting ``min_rows``."""
    return df.agg(
        F.count("*").alias("row_count"), (F.count("*") >= min_rows).alias("passed")
    )


def check_mart(mart: Mart, df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Return one result row for each of a mart's not-null, uniqueness and row count checks.

    Nulls in nullable columns are counted, but are non-blocking.
    """
    null_check_columns = mart.never_null + mart.rarely_null
    null_counts = (
        F.count_if(F.isnull(name)).alias(name) for name in null_check_columns
    )
    duplicate_counts = {
        name: check_unique(df, [name]).agg(F.count("*")).scalar()
        for name in mart.unique
    }
    failures = {
        **{("not_null", name): F.col(name) for name in null_check_columns},
        **{("unique", name): count for name, count in duplicate_counts.items()},
        ("row_count", "*"): (F.col("checked_rows") < min_rows).cast("long"),
    }
    check_structs = (
        F.struct(*map(F.lit, check), count.alias("n"))
        for check, count in failures.items()
    )
    counts = df.agg(F.count("*").alias("checked_rows"), *null_counts)
    counts = counts.withColumn("listed", F.array(*check_structs))
    checks = counts.select(
        "*", F.inline("listed").alias("check_name", "column_name", "failures")
    )
    return checks.select(
        F.lit(mart.name).alias("mart"),
        "check_name",
        "column_name",
        "checked_rows",
        "failures",
        F.expr("failures = 0").alias("passed"),
        (~F.col("column_name").isin(*mart.rarely_null)).alias("blocking"),
    )


def enforce_checks(checks: DataFrame) -> None:
    """Raise a QualityError listing all failed blocking checks, if there are any."""
    if failed := checks.filter("blocking AND NOT passed").collect():
        names = sorted(
            f"{row.mart}: {row.check_name}({row.column_name})" for row in failed
        )
        message = f"blocking checks failed: {'; '.join(names)}"
        log.error(message)
        raise QualityError(message)
