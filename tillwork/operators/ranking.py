"""Exact global ranks and quantiles without a single-partition sort."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.numbers import floor_div, log_bucket
from tillwork.operators.joins import null_safe_join
from tillwork.operators.ordered import BucketedWindow, running_sum
from tillwork.sources.scratch import materialize


def compute_cumulative_weights(
    df: DataFrame, *measures: str, weight: Column | None = None, descending: bool = True
) -> DataFrame:
    """Sum the weight at (``tied``) and strictly before (``ahead``) each distinct measure value.

    In each output row, ``measure`` names the column that holds the value; the other measure columns
    are null. ``weight`` defaults to 1 per row. Ties are pre-aggregated before the shuffle, so
    frequent values do not cause skew.
    """
    exploded = df.withColumn("measure", F.explode(F.lit(list(measures))))
    value_cols = (
        F.when(F.col("measure") == name, F.col(name)).alias(name) for name in measures
    )
    tied_weight = F.sum(F.lit(1) if weight is None else weight).alias("tied")
    value_weights = exploded.groupBy("measure", *value_cols).agg(tied_weight)
    bucket_id = log_bucket(F.coalesce(*measures))
    window = BucketedWindow(["measure"], measures, bucket_id, descending)
    return window.with_preceding(value_weights, ahead=running_sum("tied"))


def with_ranks(df: DataFrame, **measures: str) -> DataFrame:
    """Add a descending rank per measure, with nulls last. Ties share a rank and leave a gap.

    The input is read more than once and should be materialized.
    """
    ranked = df
    cumulative_weights = materialize(compute_cumulative_weights(df, *measures.values()))
    for name, measure in measures.items():
        weights = cumulative_weights.filter(F.col("measure") == measure)
        ranked = null_safe_join(
            ranked, weights.select(measure, (F.col("ahead") + 1).alias(name)), [measure]
        )
    return ranked


def top_n_with_ties(df: DataFrame, measure: str, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, including ties, with their rank in ``rank_col``."""
    top_values = df.select(measure).orderBy(F.desc(measure)).limit(n)
    with_top_values = df.withColumn(
        "_best", top_values.agg(F.collect_list(measure)).scalar()
    )
    num_greater = F.array_size(F.filter("_best", lambda value: value > F.col(measure)))
    top_rows = with_top_values.filter(F.col(measure) >= F.array_min("_best"))
    return top_rows.withColumn(rank_col, num_greater.cast("long") + 1).drop("_best")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, ignoring nulls.

    Percentile ``p`` is the value at ascending position ``ceil(p * n / 100)``. The first pass counts
    values per logarithmic bucket to find the buckets containing those positions. The second pass
    sorts only those buckets, so most of the data is never shuffled.
    """
    values = df.filter(F.isnotnull(value_col)).select(
        *keys, value_col, log_bucket(value_col).alias("_slice")
    )
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("count").over(group_window)
    preceding_count = F.sum("count").over(group_window.orderBy("_slice")) - F.col(
        "count"
    )
    offsets = {
        name: floor_div(group_size * p + 99, 100) - preceding_count
        for name, p in percentiles.items()
    }
    has_quantile = reduce(
        operator.or_, (F.col(name).between(1, F.col("count")) for name in percentiles)
    )
    target_buckets = (
        values.groupBy(*keys, "_slice")
        .count()
        .withColumns(offsets)
        .filter(has_quantile)
    )

    candidates = null_safe_join(
        values, materialize(target_buckets.drop("count")), [*keys, "_slice"]
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    value_counts = (
        candidates.groupBy(*candidates.columns)
        .count()
        .withColumn("_through", running_count)
    )
    rank_range = (F.col("_through") - F.col("count") + 1, F.col("_through"))
    return value_counts.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col(name).between(*rank_range), F.col(value_col))).alias(
                name
            )
            for name in percentiles
        )
    )
