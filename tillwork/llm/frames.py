"""DataFrame helpers shared by the corpus operators."""

import json
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.sources.scratch import materialize
from tillwork.sources.settings import default_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 1 << 17
_MIN_KEY_SENTINEL = -1e300
_DOUBLE_BITS = 53
_BITS_PER_KEY = 32
_MAX_BITMAP_WORDS = 1 << 21


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Return a list or dict as a single literal; ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def might_contain(stored_df: DataFrame, key: Column) -> Column:
    """Return a Bloom filter predicate, true if ``key`` occurs in ``stored_df`` with the same type.

    It is false for most other rows, so they can skip a shuffle or an expensive step. The keys are
    hashed into a bitmap of at most 16 MB. Beyond a few hundred million keys, every row passes.
    """
    num_words = min(stored_df.count() * _BITS_PER_KEY // 64 + 1, _MAX_BITMAP_WORDS)
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * num_words)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_offset = bit_index % 64
    bitmasks = stored_df.select(
        word_index, F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    )
    zero_words = stored_df.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        zero_words.union(bitmasks).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.bit_get(F.get(bitmap, word_index), bit_offset) == 1


def global_row_numbers(
    df: DataFrame, key: Column, ties: Sequence[str] = ()
) -> tuple[Column, int]:
    """Return a 0-based row number column ordered by a numeric key, nulls first, and the row count.

    Rows are range-partitioned on the key's quantiles into slices that are sorted independently,
    and each slice is offset by the row count of the preceding ones. Equal keys are ordered by the
    hash of the ``ties`` columns, which also salts a hot key, including null, across all the slices
    that it spans. The numbering does not depend on the slice boundaries. The key is scanned twice
    up front, so ``df`` must return the same rows on every read.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
    approx_key = F.coalesce(key.cast("double"), F.lit(_MIN_KEY_SENTINEL))
    probabilities = [n / num_slices for n in range(1, num_slices)]
    boundaries = df.select(approx_key.alias("key")).approxQuantile(
        "key", probabilities, 0.5 / num_slices
    )
    salt = (
        F.shiftrightunsigned(F.xxhash64(key, *ties), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )
    slice_id = _assign_slice(approx_key, boundaries, salt)

    slice_sizes = dict(df.groupBy(slice_id.alias("slice")).count().collect())
    offsets = [
        0,
        *accumulate(slice_sizes.get(n, 0) for n in range(len(boundaries) + 1)),
    ]
    local_row_number = F.row_number().over(
        Window.partitionBy(slice_id).orderBy(key, salt, *ties)
    )
    return (
        collection_literal(offsets, "array<long>")[slice_id] + local_row_number - 1,
        offsets[-1],
    )


def _assign_slice(key: Column, boundaries: list[float], salt: Column) -> Column:
    """Return the key's slice id, using ``salt`` to choose when several slices end at the key.

    The salt is not evaluated if no boundary repeats. A double beyond 2**53 may represent several
    integers, which salting would reorder, so such a key stays in one slice.
    """
    first_slice = count_below(key, boundaries)
    exact_bounds = [
        bound
        for bound in boundaries
        if bound == _MIN_KEY_SENTINEL or abs(bound) < 2**_DOUBLE_BITS
    ]
    duplicates = [
        bound for bound, next_bound in pairwise(exact_bounds) if bound == next_bound
    ]
    if not duplicates:
        return first_slice
    num_at_or_below = count_below(
        key, [math.nextafter(bound, -math.inf) for bound in duplicates]
    )
    return first_slice + (
        salt * (num_at_or_below - count_below(key, duplicates) + 1)
    ).cast("int")


def count_below(value: Column, sorted_values: Sequence[float]) -> Column:
    """Count the ascending ``sorted_values`` below ``value`` using binary search; 0 for null."""
    numbers = collection_literal(list(sorted_values), "array<double>")
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(numbers, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(collection_literal(strides, "array<int>"), F.lit(0), advance)
