"""Fixity audits of archive replicas using Merkle trees.

From the top, a replica's tree has one root, 1,024 archive hash buckets (``shelf``), the archives,
their offset ranges of 256 MB, 4 MB and 64 KB, and the records that start in those ranges. A node's
digest covers the keys and digests of its children in order. A tree is built where its replica is
stored and can be kept as a manifest; an audit needs only the trees.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.llm.frames import store
from tillwork.operators.joins import null_safe_join, union_all
from tillwork.sources.scratch import supersede

_NUM_ARCHIVE_BUCKETS = 1024
_RANGE_BITS = {"wide_range": 28, "middle_range": 22, "narrow_range": 16}
# A node at depth d is keyed by the first d of these columns.
_TREE_PATH_COLUMNS = ("shelf", "archive", *_RANGE_BITS, "offset")
_SIDES = ("expected", "found")

MerkleTree = list[DataFrame]


def write_tree(records: DataFrame, tree_dir: str) -> MerkleTree:
    """Build a Merkle tree from ``warc.read_records`` rows and write its levels to a new directory.

    Returns the levels from the root down. The result is independent of record order and
    partitioning. An empty replica still has a root.
    """
    path_cols = {
        name: F.shiftright("offset", bits) for name, bits in _RANGE_BITS.items()
    }
    path_cols["shelf"] = F.pmod(F.xxhash64("archive"), F.lit(_NUM_ARCHIVE_BUCKETS))
    nodes = records.withColumns(path_cols).select(
        *_TREE_PATH_COLUMNS, "digest", "length", "record_id", "target_uri"
    )

    levels = []
    for depth in reversed(range(len(_TREE_PATH_COLUMNS) + 1)):
        if levels:
            child = F.struct(F.col(_TREE_PATH_COLUMNS[depth]).alias("key"), "digest")
            digest = F.sha2(F.to_json(F.sort_array(F.collect_list(child))), 256)
            nodes = (
                levels[0]
                .groupBy(*_TREE_PATH_COLUMNS[:depth])
                .agg(digest.alias("digest"))
            )
        nodes.write.parquet(_level_path(tree_dir, depth))
        reader = records.sparkSession.read.schema(nodes.schema)
        levels.insert(0, reader.parquet(_level_path(tree_dir, depth)))
    return levels


def read_tree(spark: SparkSession, tree_dir: str) -> MerkleTree:
    """Read a tree written by ``write_tree``."""
    return [
        spark.read.parquet(_level_path(tree_dir, depth))
        for depth in range(len(_TREE_PATH_COLUMNS) + 1)
    ]


def root_digest(tree: MerkleTree) -> str:
    """Return the root digest, which covers the entire replica."""
    return tree[0].first()["digest"]


def diff_replicas(expected: MerkleTree, found: MerkleTree) -> DataFrame:
    """Return the records that differ between two replicas; empty if their root digests match.

    At each level, only the children of mismatched nodes are compared. Each row has ``archive``,
    ``offset``, ``length``, ``record_id``, ``target_uri``, both digests, ``found_offset`` and
    ``problem``: ``altered``, ``missing``, ``unexpected`` or ``moved``. A moved record is intact but
    at a different offset in its archive, as is every record after deleted or inserted bytes.
    """
    leaves = _union_sides(expected[-1], found[-1])
    if root_digest(expected) == root_digest(found):
        return _build_diff_report(leaves.limit(0))

    mismatched_keys = store(
        _mismatches(_union_sides(expected[1], found[1]), 1).select(
            *_TREE_PATH_COLUMNS[:1]
        )
    )
    for depth in range(2, len(_TREE_PATH_COLUMNS)):
        nodes = _union_sides(expected[depth], found[depth])
        children = null_safe_join(
            nodes, mismatched_keys, _TREE_PATH_COLUMNS[: depth - 1], "left_semi"
        )
        mismatched_keys = supersede(
            mismatched_keys,
            _mismatches(children, depth).select(*_TREE_PATH_COLUMNS[:depth]),
        )
    return _build_diff_report(
        null_safe_join(leaves, mismatched_keys, _TREE_PATH_COLUMNS[:-1], "left_semi")
    )


def _union_sides(expected: DataFrame, found: DataFrame) -> DataFrame:
    keys = [name for name in expected.columns if name in _TREE_PATH_COLUMNS]
    details = F.struct(
        *(name for name in expected.columns if name not in _TREE_PATH_COLUMNS)
    )
    sides = zip(_SIDES, (expected, found))
    return union_all(nodes.select(*keys, details.alias(side)) for side, nodes in sides)


def _mismatches(nodes: DataFrame, depth: int) -> DataFrame:
    sides = (F.max(side).alias(side) for side in _SIDES)
    return (
        nodes.groupBy(*_TREE_PATH_COLUMNS[:depth])
        .agg(*sides)
        .filter("NOT expected <=> found")
    )


def _pair_mismatched_records(mismatches: DataFrame) -> DataFrame:
    """Pair the mismatched records in each archive by digest, then by id, then by offset.

    For duplicate digests or ids, the nth expected record is paired with the nth found record. A
    pair is keyed by ``origin``, the offset of its expected record.
    """
    sides = (
        F.struct(F.lit(side).alias("side"), F.col(side).alias("record"))
        for side in _SIDES
    )
    records = (
        mismatches.select("archive", "offset", F.inline(F.array(*sides)))
        .filter("record IS NOT NULL")
        .withColumn("origin", F.lit(None).cast("long"))
        .repartition("archive")
    )
    for field in ("record.digest", "record.record_id"):
        match_keys = ("archive", "origin", field)
        occurrence = F.row_number().over(
            Window.partitionBy(*match_keys, "side").orderBy("offset")
        )
        pair_window = Window.partitionBy(*match_keys, "nth")
        origin = F.when(
            F.count(field).over(pair_window) == 2,
            F.min_by("offset", "side").over(pair_window),
        )
        records = records.withColumn("nth", occurrence).withColumn(
            "origin", F.coalesce("origin", origin)
        )

    record = F.col("record").withField("offset", F.col("offset"))
    pairs = records.groupBy(
        "archive", F.isnull("origin"), F.coalesce("origin", "offset")
    )
    return pairs.agg(
        *(F.max(F.when(F.col("side") == side, record)).alias(side) for side in _SIDES)
    )


def _build_diff_report(leaves: DataFrame) -> DataFrame:
    problem = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("expected"), "unexpected")
        .when(F.col("expected.digest") == F.col("found.digest"), "moved")
        .otherwise("altered")
    )
    record = F.coalesce(*_SIDES)
    return _pair_mismatched_records(
        _mismatches(leaves, len(_TREE_PATH_COLUMNS))
    ).select(
        "archive",
        *(
            record[name].alias(name)
            for name in ("offset", "length", "record_id", "target_uri")
        ),
        problem.alias("problem"),
        F.col("expected.digest").alias("expected_digest"),
        F.col("found.digest").alias("found_digest"),
        F.col("found.offset").alias("found_offset"),
    )


def _level_path(tree_dir: str, depth: int) -> str:
    return f"{tree_dir}/depth_{depth}"
