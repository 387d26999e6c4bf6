"""Skew-resistant helpers for joins, repartitioning and row replication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPEAT_CHUNK_SIZE = 10_000
_MAX_DUPLICATION_RATIO = 1.2


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` and ``right`` on ``keys`` using null-safe equality.

    No join hint is set: Spark broadcasts ``right`` only if its measured size is small, and
    otherwise splits skewed partitions. Skew join optimization requires both sides to come directly
    from a shuffle, which an input just aggregated by the join keys would normally skip. Null-safe
    keys hash differently from grouping keys, so both sides are always shuffled here.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to the configured shuffle partition count before a step that multiplies rows.

    Spark sizes tasks by their input, so a small input would otherwise run in a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def repartition_with_adaptive_dedup(df: DataFrame, key: Column) -> DataFrame:
    """Repartition by ``key``, deduplicating if worthwhile. Callers must tolerate duplicates.

    Deduplication costs an extra shuffle, so the input is scanned once up front and duplicates are
    dropped only if they would inflate the largest partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_stats = df.groupBy(F.pmod(F.hash(key), F.lit(num_partitions))).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.xxhash64(*df.columns)).alias("distinct_rows"),
    )
    needs_dedup = F.max("rows") > _MAX_DUPLICATION_RATIO * F.max("distinct_rows")
    return spread(
        df.distinct() if partition_stats.agg(needs_dedup).first()[0] else df, key
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Large counts are split into chunks so the copies are generated across multiple tasks.
    """
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_REPEAT_CHUNK_SIZE))
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + _REPEAT_CHUNK_SIZE - 1, F.col(count_col))
    )
    return (
        spread(chunks, *chunks.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_start")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
