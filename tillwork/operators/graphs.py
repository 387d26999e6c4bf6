"""Connected components and PageRank implemented with joins and aggregations.

Adjacency lists are never collected, so high-degree nodes are safe. Intermediate results are
checkpointed to shared storage, so losing an executor only recomputes the iterations since the
last checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.numbers import total
from tillwork.operators.joins import null_safe_join, spread, union_all
from tillwork.sources.scratch import materialize, release, supersede

_CHECKPOINT_INTERVAL = 10
_SALTED_KEY = ["id", "lane"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected ``src``-``dst`` graph to its component's ``root``.

    The root is the smallest node in the component and has no row of its own. Alternates large-star
    and small-star steps (Kiveris et al., 2014), so a chain of n nodes takes about log n iterations.
    """
    links = edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = supersede(links, _small_star(_large_star(links)))
    return links


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    moves_per_lane: int = 50_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each non-null ``node``.

    ``edges`` has ``src``, ``dst`` and ``weight`` columns. Dangling nodes always teleport. Scores
    sum to 1, with an L1 error of at most roughly ``tolerance``. Both inputs are read more than once
    and should be materialized.

    Edges are partitioned once by source node. High-degree sources are salted to avoid skew.
    """
    # Numeric ids join and sort much faster than strings. Materialize them so they stay stable.
    outgoing = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("outgoing"),
        F.ceil(F.count("*") / moves_per_lane).alias("lanes"),
    )
    nodes = nodes.select("node").join(outgoing, "node", "left").fillna(0, "lanes")
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    stored_transitions = materialize(_build_transitions(nodes, edges))
    uniform_score = 1 / max(1, nodes.count())
    transitions = (
        spread(stored_transitions, *_SALTED_KEY)
        .sortWithinPartitions(*_SALTED_KEY)
        .persist()
    )

    # The teleport mass is a scalar, updated at each checkpoint. Whatever its value in between, the
    # iterations converge to a multiple of the true scores, and normalizing removes that factor.
    scores = materialize(
        nodes.select("id", "lanes", F.lit(uniform_score).alias("score"))
    )
    dangling_mass = total(F.when(F.col("lanes") == 0, F.col("score")))
    agg_exprs = (
        total("score"),
        (1 - damping) * total("score") + damping * dangling_mass,
        total("change"),
    )
    total_mass = 1.0
    teleport_mass = 1 - damping
    error = 1.0
    try:
        while error > tolerance:
            scores = supersede(
                scores,
                _walk(scores, transitions, damping, teleport_mass * uniform_score),
            )
            total_mass, teleport_mass, delta = scores.agg(*agg_exprs).first()
            error = 2 * delta * damping / (1 - damping) / (total_mass or 1)
    finally:
        transitions.unpersist()
        release(stored_transitions)
    return nodes.join(scores, "id").select(
        "node", (F.col("score") / total_mass).alias("score")
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build transition probabilities (``chance``) from ``id`` to ``target``, salted by ``lane``.

    A zero-probability self-loop keeps each node in the scores and carries its number of salt
    buckets (``lanes``).
    """
    indexed_edges = null_safe_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    )
    indexed_edges = null_safe_join(
        indexed_edges, nodes.selectExpr("node AS dst", "id AS target"), ["dst"]
    )
    salt_expr = "pmod(xxhash64(target), lanes) AS lane"
    return union_all(
        [
            indexed_edges.selectExpr(
                "id", salt_expr, "target", "weight / outgoing AS chance"
            ),
            nodes.selectExpr(
                "id", "0L AS lane", "id AS target", "0D AS chance", "lanes"
            ),
        ]
    )


def _walk(
    scores: DataFrame, transitions: DataFrame, damping: float, teleport_score: float
) -> DataFrame:
    """Run power iterations up to the next checkpoint, shuffling only the scores.

    Returns the updated scores with their absolute ``change`` in the last iteration.
    """
    score = damping * F.sum(F.col("score") * F.col("chance")) + teleport_score
    previous_score = F.sum(F.when(F.isnotnull("lanes"), F.col("score")))
    agg_exprs = {
        "lanes": F.max("lanes"),
        "score": score,
        "change": F.abs(score - previous_score),
    }
    salt_expr = "explode(sequence(0, greatest(lanes, 1) - 1)) AS lane"
    for _ in range(_CHECKPOINT_INTERVAL):
        contributions = transitions.join(
            scores.selectExpr("id", "score", salt_expr), _SALTED_KEY
        )
        by_target = contributions.groupBy(F.col("target").alias("id"))
        scores = by_target.agg(
            *(column.alias(name) for name, column in agg_exprs.items())
        )
    return scores


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = null_safe_join(links, min_neighbours, ["root"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    is_smallest = F.col("root") == F.col("smallest")
    upper_endpoint = F.when(is_smallest, F.col("node")).otherwise(F.col("root"))
    joined = null_safe_join(links, _min_neighbours(links), ["node"])
    return joined.select(
        upper_endpoint.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one link."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    node_flags = endpoints.groupBy("end").agg(
        ((F.min("side") == 0) & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0
