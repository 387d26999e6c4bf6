"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

Shuffled rows are assigned round-robin: position p maps to slot ``p // shards`` of shard
``p % shards``. Shard sizes therefore differ by at most one row, and the mapping between row numbers
and positions can be computed in either direction from the seed and row count, without reading data.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.frames import global_row_numbers
from tillwork.llm.words import mix64

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)``.

    A balanced Feistel network permutes a domain rounded up to the next power of four. Out-of-range
    outputs are permuted again until they are below ``size`` (cycle walking), which takes at most
    four passes on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _FEISTEL_ROUNDS),
            "<u8",
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            # Swap the halves back so that reversing the round keys inverts the permutation.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot`` within that shard, both zero-based.

    Rows are numbered by ``doc_id`` (nulls first), so the result is independent of input order and
    partitioning. Text is used only to break ties, by its hash. Duplicate rows get distinct
    positions. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_number, row_count = global_row_numbers(docs, F.col("doc_id"), ties=["text"])
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    permuted = docs.withColumn("slot", row_number).withColumn(
        "slot", permute_row_numbers("slot")
    )
    shard = (F.col("slot") % num_shards).cast("int")
    return permuted.withColumns(
        {"shard": shard, "slot": F.expr(f"slot DIV {num_shards}")}
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write rows in slot order to a new Parquet directory, partitioned as ``shard=S/part=P``.

    Slot n is row ``n % rows_per_file`` of part ``n // rows_per_file``. Parts are written in
    parallel, so no task has to hold a whole shard. An existing ``part`` column is overwritten.
    """
    with_part = sharded_docs.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    sorted_docs = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_docs.write.partitionBy("shard", "part").parquet(path)
