"""Length-bucketed training batches that minimize padding for a given number of buckets."""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.frames import (
    collection_literal,
    count_below,
    global_row_numbers,
    store,
)


def plan_batches(
    sequences: DataFrame, buckets: int = 16, token_budget: int = 65_536, seed: int = 0
) -> DataFrame:
    """Assign each sequence from ``tokenize_documents`` to a length bucket and a batch slot.

    Adds ``padded_length`` and the contiguous, zero-based ``bucket``, ``batch_id`` and
    ``batch_slot``. Bucket boundaries are optimal for the full length histogram, which has at most
    ``token_budget`` entries. Sequences in a bucket are shuffled by ``seed`` and split into batches
    whose padded size fits the budget, so only a bucket's last batch can be partial. Duplicate
    sequences each get a slot, and extra input columns are dropped.

    Raises ``ValueError`` if a sequence is empty or exceeds the budget.
    """
    sequence_cols = [
        "doc_id",
        "piece",
        "token_start",
        "n_tokens",
        *{"tokens"} & set(sequences.columns),
    ]
    sequences = store(sequences.select(sequence_cols))
    capped_length = F.least("n_tokens", F.lit(token_budget + 1))
    histogram = dict(sequences.groupBy(capped_length).count().collect())
    if not all(0 < n <= token_budget for n in histogram):
        raise ValueError(f"every sequence must have from 1 to {token_budget} tokens")
    boundaries = find_optimal_boundaries(histogram, buckets)

    layouts, first_row, first_batch = [], 0, 0
    for boundary in boundaries:
        batch_size = token_budget // boundary
        layouts.append([boundary, batch_size, first_row, first_batch])
        n_rows = (
            sum(count for n, count in histogram.items() if n <= boundary) - first_row
        )
        first_row = first_row + n_rows
        first_batch = first_batch + -(-n_rows // batch_size)

    bucketed = sequences.withColumn(
        "bucket", count_below(F.col("n_tokens"), boundaries)
    )
    shuffle_key = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "piece"), F.lit(2**40)) / 2**40
    )
    row_number, _ = global_row_numbers(
        bucketed, F.col("bucket") + shuffle_key, ties=sequence_cols
    )
    layout = collection_literal(layouts, "array<array<long>>")[F.col("bucket")]
    layout_fields = ("padded_length", "batch_rows", "first_row", "first_batch")
    layout_cols = {name: layout[i] for i, name in enumerate(layout_fields)}
    return bucketed.withColumns({"number": row_number, **layout_cols}).selectExpr(
        *sequence_cols,
        "bucket",
        "int(padded_length) AS padded_length",
        "first_batch + (number - first_row) DIV batch_rows AS batch_id",
        "int((number - first_row) % batch_rows) AS batch_slot",
    )


def build_padded_batches(plan: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch with its ``doc_ids``, ``lengths`` and padded ``input_ids``.

    ``plan`` must include the ``tokens`` column.
    """
    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    row = F.struct(
        "batch_slot", "doc_id", "n_tokens", F.concat("tokens", padding).alias("ids")
    )
    rows = F.sort_array(F.collect_list(row)).alias("rows")
    return (
        plan.groupBy("batch_id", "bucket")
        .agg(rows)
        .selectExpr(
            "batch_id",
            "bucket",
            "rows.doc_id AS doc_ids",
            "rows.n_tokens AS lengths",
            "rows.ids AS input_ids",
        )
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` upper length boundaries that minimize total padding.

    Uses dynamic programming: with k buckets, the optimal cost of the j shortest lengths is the
    minimum over i < j of ``cost[k - 1][i] + (cum_counts[j] - cum_counts[i]) * length[j]``. Each i
    defines a line in ``length[j]``, so keeping only their lower envelope (the convex hull trick)
    takes linear time per bucket. All arithmetic uses exact integers.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost, backpointers = {0: 0}, []
    for buckets_used in range(min(buckets, len(lengths))):
        cost, best_starts = _add_bucket(lengths, cum_counts, cost, buckets_used)
        backpointers.append(best_starts)

    boundaries, end = [], len(lengths)
    for best_starts in reversed(backpointers):
        boundaries.append(lengths[end - 1])
        end = best_starts[end]
    return boundaries[::-1]


def _add_bucket(
    lengths: list[int], cum_counts: list[int], cost: dict[int, int], buckets_used: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the optimal cost with one more bucket, and its start, for each prefix of ``lengths``."""

    def split_cost(start: int, end: int) -> int:
        return cost[start] + (cum_counts[end] - cum_counts[start]) * lengths[end - 1]

    def is_middle_dominated(a: int, b: int, c: int) -> bool:
        delta_ab = cost[b] - cost[a]
        delta_bc = cost[c] - cost[b]
        return delta_ab * (cum_counts[c] - cum_counts[b]) >= delta_bc * (
            cum_counts[b] - cum_counts[a]
        )

    envelope, best_starts = deque(), {}
    for end in range(buckets_used + 1, len(lengths) + 1):
        if end - 1 in cost:
            while len(envelope) > 1 and is_middle_dominated(
                envelope[-2], envelope[-1], end - 1
            ):
                envelope.pop()
            envelope.append(end - 1)
        while len(envelope) > 1 and split_cost(envelope[1], end) < split_cost(
            envelope[0], end
        ):
            envelope.popleft()
        best_starts[end] = envelope[0]
    return {
        end: split_cost(start, end) for end, start in best_starts.items()
    }, best_starts
