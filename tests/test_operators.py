"""Tests that skew-safe operators match naive implementations and distribute work across tasks."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    get_executed_plan,
    make_df,
    compute_exact_pagerank,
    tuples,
)
from tillwork.functions.days import HOUR
from tillwork.operators.graphs import connected_components, pagerank
from tillwork.operators.joins import null_safe_join, repeat_rows
from tillwork.operators.ordered import last_non_null, event_time_window, running_sum
from tillwork.operators.pairs import generate_member_pairs, count_cooccurring_pairs
from tillwork.operators.ranking import exact_quantiles, top_n_with_ties, with_ranks
from tillwork.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df):
    sizes = Counter(
        partition_id
        for partition_id, *_ in tuples(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def measures(spark):
    rng = random.Random(2)
    candidates = [None, 0, 1, 1, 1, -1, 2**62, -(2**62), *range(10**6, 10**6 + 30)]
    values = (rng.choice([*candidates, rng.randrange(-999, 999)]) for _ in range(900))
    rows = [(n, rng.choice("ab"), value) for n, value in enumerate(values)]
    return make_df(spark, rows, "id BIGINT, key STRING, value BIGINT")


@pytest.mark.parametrize("backwards", [False, True])
def test_bucketed_window_matches_standard_window(spark, backwards):
    rng = random.Random(1)
    timestamps = rng.sample(range(-40 * HOUR, 40 * HOUR, HOUR // 12), 600)
    keys = ["hot", "hot", "b", None]
    values = [None] * 4 + [3, -5]
    rows = [
        (rng.choice(keys), timestamp, rng.choice(values)) for timestamp in timestamps
    ]
    rows = make_df(spark, rows, "key STRING, event_timestamp BIGINT, value BIGINT")
    bucketed_window = event_time_window("key", backwards=backwards)
    result_df = bucketed_window.with_preceding(
        rows, total=running_sum("value"), latest=last_non_null("value")
    )

    standard_window = Window.partitionBy("key").orderBy(
        (F.desc if backwards else F.asc)("event_timestamp")
    )
    preceding_window = standard_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.last("value", ignorenulls=True).over(preceding_window),
        F.lag("value").over(standard_window),
    )
    assert tuples(bucketed_window.with_previous(result_df, previous="value")) == tuples(
        expected_df
    )


def test_bucketed_window_distributes_single_key_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(20_000).selectExpr(
        "id < 0 AS key", f"id * {HOUR // 200} AS event_timestamp"
    )
    assert (
        largest_task_share(
            event_time_window("key").with_previous(df, before="event_timestamp")
        )
        < 0.25
    )


def test_ranks_match_global_window(measures):
    expected_df = measures.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("value")))
    )
    assert tuples(with_ranks(measures, rank="value")) == tuples(expected_df)
    assert tuples(top_n_with_ties(measures, "value", 40, "rank")) == tuples(
        expected_df.filter("rank <= 40")
    )


def test_exact_quantiles_match_nearest_rank_method(measures):
    percentiles = {f"p{p}": p for p in (1, 7, 50, 95, 100)}
    expected = []
    for key in "ab":
        values = sorted(v for _, k, v in tuples(measures) if k == key and v is not None)
        ranks = (
            math.ceil(percentile * len(values) / 100)
            for percentile in percentiles.values()
        )
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    assert_rows(exact_quantiles(measures, ["key"], "value", percentiles), expected)


def test_join_to_large_aggregate_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = materialize(
        spark.range(200_000).selectExpr("if(id % 10 > 0, -1, id) AS key", "id")
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.expr("id - first")))
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = make_df(
        spark, [("a", 305_001), ("b", 1), ("c", 0), ("d", -2)], "key STRING, n BIGINT"
    )
    repeated_df = repeat_rows(df, "n", "copy")
    counts_df = repeated_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert tuples(counts_df) == [("a", 305_001, 305_001, 305_001), ("b", 1, 1, 1)]
    assert largest_task_share(repeated_df) < 0.4


def test_connected_components_handles_chains_stars_and_loops(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 1500)
    chain_nodes = nodes[:700]
    star_nodes = nodes[700:1100]
    other_nodes = nodes[1100:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(200)
    ] + [(5, None)]
    components = {node: {node} for node in nodes}
    for src, dst in edges[:-1]:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(
        connected_components(make_df(spark, edges, "src BIGINT, dst BIGINT")), expected
    )


@pytest.mark.parametrize("moves_per_lane", [1, 1000])
def test_pagerank_converges_with_cycle_dangling_node_and_isolated_node(
    spark, moves_per_lane
):
    nodes = list("abcdef")
    edges = [("a", "b", 1), ("b", "a", 1), ("c", "a", 3), ("c", "d", 1), ("e", "c", 2)]
    scores_df = pagerank(
        make_df(spark, zip(nodes), "node STRING"),
        make_df(spark, edges, "src STRING, dst STRING, weight BIGINT"),
        moves_per_lane=moves_per_lane,
    )
    assert_rows(scores_df, compute_exact_pagerank(nodes, edges).items())


def test_member_pairs_are_generated_exactly_once_across_blocks(spark):
    members_df = spark.range(300).selectExpr(
        "id AS member", "'g' AS group", "300 AS size"
    )
    assert tuples(generate_member_pairs(members_df)) == list(
        combinations(range(300), 2)
    )


def test_cooccurring_pairs_match_brute_force_counts(spark):
    rng = np.random.default_rng(6)
    sizes = [300, 150, 150, 90] + [4] * 300
    groups = [rng.choice(400, size, replace=False).tolist() for size in sizes]
    rows = [(f"g{n}", member) for n, group in enumerate(groups) for member in group]
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [(a, b, count) for (a, b), count in pair_counts.items() if count > 1]
    assert_rows(
        count_cooccurring_pairs(make_df(spark, rows, "group STRING, member BIGINT")),
        expected,
    )


def test_cooccurring_pairs_avoid_pair_explosion_for_large_group(spark):
    large_group_df = spark.range(200_000).selectExpr("'giant' AS group", "id AS member")
    small_groups_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS group", "id AS member"
    )
    pairs_df = count_cooccurring_pairs(
        materialize(large_group_df.union(small_groups_df))
    )
    assert tuples(pairs_df.groupBy(F.expr("b - a"), "together").count()) == [
        (1, 2, 100_000)
    ]
