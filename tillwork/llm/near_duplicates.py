"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

1. Exact duplicates are collapsed first, so they add no cost to later stages.
2. Each signature band hashes to a *bucket*. Texts that share a bucket are candidates.
3. Overlapping buckets are merged into *cells*, so a text is shuffled for verification about once
   rather than once per band. Every bucket is fully contained in one cell.
4. Each cell is split into *blocks* of bounded size. A task verifies two blocks at a time and emits
   only the edges of a spanning forest. Candidate pairs are never materialized as rows.
5. The first pass compares every block with the first block of its cell, which connects even a very
   large cluster of near-duplicates in linear time.
6. In cells with many blocks, a shingle count filter then prunes texts that overlap too little with
   other clusters, such as those that share only boilerplate. Only the remaining texts are compared
   exhaustively.

Bucket sizes are not capped: clusters are the connected components of all verified candidate pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.numbers import total
from tillwork.llm.chunks import iter_chunks, apply_text_udf, text_bytes
from tillwork.llm.frames import might_contain, store
from tillwork.llm.probminhash import weighted_shingles
from tillwork.llm.words import mix64
from tillwork.operators.graphs import connected_components
from tillwork.operators.joins import null_safe_join
from tillwork.sources.scratch import releasing

# Added to each text's byte length when sizing blocks, to also limit the number of short texts.
_TEXT_OVERHEAD_BYTES = 2048
_BAND_BITS = 8
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Texts match if their probability Jaccard similarity is at least ``threshold``.

    Banding misses a pair of similarity s with probability ``(1 - s**band_rows) ** bands``.
    With the defaults, this false negative rate is 6e-5 at 0.8 and 3e-7 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.bands <= 2**_BAND_BITS:
            raise ValueError(f"bands must lie between 1 and {2**_BAND_BITS}")

    def buckets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's bucket key for every band. The low bits encode the band index."""
        shingle_sets = weighted_shingles([texts], self.shingle_words)
        signatures = shingle_sets.signatures(self.bands * self.band_rows)
        hashes = np.zeros((len(texts), self.bands), np.uint64)
        for row in range(self.band_rows):
            hashes = mix64(hashes + signatures[:, row :: self.band_rows])
        return list((hashes.view(np.int64) << _BAND_BITS) | np.arange(self.bands))

    def needs_and_shingles(self, texts: list[bytes]) -> list[tuple[float, np.ndarray]]:
        """Return each text's share of the overlap required to match, and its distinct shingles."""
        shingle_sets = weighted_shingles([texts], self.shingle_words)
        shingles = np.split(
            shingle_sets.elements.view(np.int64), shingle_sets.starts[1:]
        )
        return list(zip(shingle_sets.needs(self.threshold - _EPSILON), shingles))

    def spanning_links(self, block_pair: pa.Table) -> pa.Table:
        """Return edges with the same connected components as the block pair's verified matches.

        Each cluster is built by breadth-first search, starting from the text with the highest
        fraction of shared shingles. Visited texts are removed from the candidate pool.
        """
        shingle_sets = weighted_shingles(
            iter_chunks(block_pair["text"]), self.shingle_words
        )
        min_similarity = self.threshold - _EPSILON
        shared_counts = shingle_sets.common_counts()
        min_overlaps = shingle_sets.needs(min_similarity)
        bucket_lists = block_pair["buckets"].combine_chunks()
        keys = bucket_lists.flatten().to_numpy()
        buckets = np.repeat(np.arange(len(block_pair))[:, None], self.bands, axis=1)
        buckets[
            bucket_lists.value_parent_indices().to_numpy(), keys % 2**_BAND_BITS
        ] = keys

        roots = np.full(len(block_pair), -1)
        unvisited = np.argsort(-shared_counts / shingle_sets.sizes)
        while len(unvisited):
            queue, unvisited = [unvisited[0]], unvisited[1:]
            for node in queue:
                max_overlaps = np.minimum(shared_counts[node], shared_counts[unvisited])
                candidates = unvisited[
                    max_overlaps >= min_overlaps[node] + min_overlaps[unvisited]
                ]
                candidates = candidates[
                    (buckets[candidates] == buckets[node]).any(axis=1)
                ]
                if len(candidates):
                    matches = candidates[
                        shingle_sets.similarities(node, candidates) >= min_similarity
                    ]
                    roots[matches] = queue[0]
                    queue.extend(matches)
                    unvisited = unvisited[roots[unvisited] < 0]
        doc_ids = block_pair["doc_id"].to_numpy()
        return pa.table({"src": doc_ids[roots >= 0], "dst": doc_ids[roots[roots >= 0]]})


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per ``doc_id``, with the lowest id in its cluster as ``class_id``.

    ``kept`` is true only for that lowest id. Null, empty and blank texts are duplicates of each
    other. Texts shorter than a shingle match only texts with the same words. Rows that share an id
    are treated as one document, which can match through any of their texts. Rows with a null id
    are ignored. ``block_bytes`` controls task size and does not affect the result.
    """
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    clusters = doc_ids.join(
        _find_duplicates(docs, config, block_bytes), "doc_id", "left"
    )
    return clusters.select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("class_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Deduplicate ``docs`` to one unchanged row per ``cluster_near_duplicates`` cluster.

    The row with the lowest id is kept, with ties going to the text that sorts last. Rows with a
    null id are always kept.
    """
    doc_id = F.col("doc_id").cast("long")
    duplicates = _find_duplicates(docs, config, block_bytes)
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1")
    dedup_ids = store(duplicates.select("doc_id").union(repeated_ids.select("doc_id")))
    needs_dedup = doc_id.isNotNull() & might_contain(dedup_ids, doc_id)

    rows = docs.filter(needs_dedup).select("doc_id", F.struct("*").alias("doc"))
    canonical = rows.join(duplicates, "doc_id", "left_anti")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("doc.text"))
    )
    deduplicated = (
        canonical.withColumn("repeat", row_number).filter("repeat = 1").select("doc.*")
    )
    return deduplicated.union(docs.filter(~needs_dedup))


def _find_duplicates(
    docs: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``root``, the lowest id in its cluster. Roots are omitted."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    with releasing() as keep:
        signatures = store(_compute_signatures(texts, config))
        canonical_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("dst"))
        exact_edges = null_safe_join(signatures, canonical_ids, ["digest"]).select(
            F.col("doc_id").alias("src"), "dst"
        )

        candidates = store(_find_candidates(signatures))
        members = store(_assign_cells(candidates))
        candidate_texts = texts.filter(might_contain(candidates, F.col("doc_id")))
        candidate_texts = null_safe_join(
            candidate_texts, candidates.select("doc_id", "buckets"), ["doc_id"]
        )
        candidate_texts = store(candidate_texts.distinct())

        cells = members.groupBy("cell").agg(F.sum("size").alias("cell_size"))
        blocked = _assign_initial_blocks(
            null_safe_join(members, cells, ["cell"]), block_bytes
        )
        roots = connected_components(
            exact_edges.union(_verified(blocked, candidate_texts, config))
        )

        large_cell_members = null_safe_join(
            members, cells.filter(F.col("cell_size") > 2 * block_bytes), ["cell"]
        )
        unresolved = store(_filter_multi_cluster_cells(large_cell_members, roots))
        if not unresolved.isEmpty():
            blocked = _assign_leader_blocks(
                _prune_candidates(unresolved, candidate_texts, config), block_bytes
            )
            second_pass_edges = _verified(blocked, candidate_texts, config)
            roots = connected_components(
                roots.toDF("src", "dst").union(second_pass_edges)
            )
        return keep(roots).withColumnRenamed("node", "doc_id")


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    return texts.select(
        "doc_id",
        F.unhex(F.sha2(text_bytes(), 256)).alias("digest"),
        (F.length(text_bytes()).cast("long") + _TEXT_OVERHEAD_BYTES).alias("size"),
        apply_text_udf(config.buckets, "array<long>").alias("buckets"),
    )


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return distinct texts with shared ``buckets``, and the largest such bucket as ``fullest``."""
    distinct_texts = signatures.groupBy("digest", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    entries = distinct_texts.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    return (
        null_safe_join(entries, shared_buckets, ["bucket"])
        .groupBy("doc_id", "size")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.max(F.struct("count", "bucket")).alias("fullest"),
        )
    )


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Assign texts to cells. A bucket's ``cell`` is the largest bucket containing any of its texts."""
    entries = candidates.withColumn("bucket", F.explode("buckets"))
    cells = entries.groupBy("bucket").agg(F.max("fullest")["bucket"].alias("cell"))
    return (
        null_safe_join(entries, cells, ["bucket"])
        .select("cell", "doc_id", "size")
        .distinct()
    )


def _assign_initial_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each cell into blocks, with the first block as the only leader.

    This is enough to fully verify a cell with two blocks.
    """
    blocks = F.greatest(F.ceil(F.col("cell_size") / block_bytes), F.lit(2))
    return members.withColumns(
        {"block": _hash_to_block(blocks), "blocks": blocks, "leading": F.lit(1)}
    )


def _filter_multi_cluster_cells(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of cells that still span multiple clusters, each with its cluster ``root``."""
    labelled = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.select(
        "cell", "doc_id", "size", F.coalesce("root", "doc_id").alias("root")
    )
    return null_safe_join(
        labelled, _find_cross_cluster_keys(labelled, "cell"), ["cell"]
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep only members that could still match another cluster in their cell.

    ``need`` is a text's share of the required overlap. ``room`` is its slack: the number of its
    shingles found in other clusters, minus ``need``. Two texts can match only if the ``room`` of
    each is at least the ``need`` of the other.
    """
    shingle_set = apply_text_udf(
        config.needs_and_shingles, "need double, shingles array<long>"
    )
    occurrences = store(
        members.join(texts, "doc_id")
        .select(*members.columns, shingle_set.alias("set"))
        .select(
            *members.columns, "set.need", F.explode("set.shingles").alias("shingle")
        )
    )
    join_keys = ["cell", "shingle"]
    shared_shingles = null_safe_join(
        occurrences, _find_cross_cluster_keys(occurrences, *join_keys), join_keys
    )
    slack = (F.count("*") - F.col("need")).alias("room")
    member_slack = store(shared_shingles.groupBy(*members.columns, "need").agg(slack))
    cell_bounds = member_slack.groupBy("cell").agg(
        F.min("need").alias("least"), F.max("room").alias("most")
    )
    return null_safe_join(member_slack, cell_bounds, ["cell"]).filter(
        "room >= least AND need <= most"
    )


def _assign_leader_blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Assign blocks so that every potentially missing edge has an endpoint in a leader block.

    Such an edge has an endpoint outside the cell's largest cluster. It also has an endpoint with
    ``room >= need``. The smaller of these two groups in each cell fills the leader blocks.
    """
    has_enough_slack = F.col("room") >= F.col("need")
    clusters = candidates.groupBy("cell", "root").agg(
        F.sum("size").alias("size"),
        total(F.when(has_enough_slack, F.col("size"))).alias("roomy"),
    )
    cells = clusters.groupBy("cell").agg(
        F.max(F.struct("size", "root"))["root"].alias("largest"),
        F.sum("size").alias("whole"),
        F.sum("roomy").alias("roomy"),
        (F.sum("size") - F.max("size")).alias("outside"),
    )
    is_outside_largest = F.col("root") != F.col("largest")
    is_leader = F.when(F.col("roomy") < F.col("outside"), has_enough_slack).otherwise(
        is_outside_largest
    )
    n_leaders = F.ceil(F.least("roomy", "outside") / block_bytes)
    n_others = F.ceil((F.col("whole") - F.least("roomy", "outside")) / block_bytes)
    return null_safe_join(candidates, cells.filter(n_leaders > 0), ["cell"]).select(
        "cell",
        "doc_id",
        F.when(is_leader, _hash_to_block(n_leaders))
        .otherwise(n_leaders + _hash_to_block(n_others))
        .alias("block"),
        (n_leaders + n_others).alias("blocks"),
        n_leaders.alias("leading"),
    )


def _verified(
    blocked: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each leader block with every other block in its cell and return the verified edges."""
    partner_blocks = F.expr("sequence(0, if(block < leading, blocks, leading) - 1)")
    return (
        blocked.join(texts, "doc_id")
        .withColumn("partner", F.explode(partner_blocks))
        .filter("partner != block")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("cell", "low", "high", "doc_id", "buckets", text_bytes().alias("text"))
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda block_pair: config.spanning_links(block_pair), "src long, dst long"
        )
    )


def _find_cross_cluster_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur with more than one cluster ``root``."""
    spans_clusters = (F.min("root") != F.max("root")).alias("spans")
    return rows.groupBy(*keys).agg(spans_clusters).filter("spans").drop("spans")


def _hash_to_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(blocks, F.lit(1)))
