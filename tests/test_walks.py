"""Tests comparing Markov attribution and browse rank with direct linear algebra solutions."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import (
    assert_rows,
    make_cleaned_events,
    make_event,
    make_df,
    run_sql,
    compute_exact_pagerank,
    tuples,
)
from tillwork.journeys import attribution
from tillwork.journeys.markov import expected_conversions_by_state
from tillwork.journeys.queries import markov_channel_attribution
from tillwork.products.queries import product_browse_rank

START, CONVERSION, LOSS = range(3)


def solve_conversion_probability(transitions, removed_state=None):
    """Return the exact conversion probability, dropping transitions out of ``removed_state``."""
    state_index = {state: n for n, state in enumerate({CONVERSION}.union(*transitions))}
    counts = np.zeros((len(state_index), len(state_index)))
    for (src, dst), count in transitions.items():
        counts[state_index[src], state_index[dst]] = (
            0 if src == removed_state else count
        )
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return float(
        np.linalg.inv(np.eye(len(state_index)) - probs)[
            state_index[START], state_index[CONVERSION]
        ]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_removal_effects_match_exact_solution_per_medium(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    journeys = defaultdict(list)
    for user, _, medium, ordered_at in tuples(run_sql(data_dir, "${touches}")):
        journeys[user, ordered_at].append(medium)
    transitions = Counter(
        transition
        for (_, ordered_at), media in journeys.items()
        for transition in pairwise(
            [START, *media, LOSS if ordered_at is None else CONVERSION]
        )
    )
    touches = Counter(medium for media in journeys.values() for medium in media)
    removal_probs = {
        medium: solve_conversion_probability(transitions, medium) for medium in touches
    }
    effects = {
        medium: 1 - removal_probs[medium] / solve_conversion_probability(transitions)
        for medium in touches
    }
    scale = sum(ordered_at is not None for _, ordered_at in journeys) / sum(
        effects.values()
    )
    expected = [
        (m, touches[m], removal_probs[m], effects[m], effects[m] * scale)
        for m in touches
    ]
    assert_rows(markov_channel_attribution(spark, data_dir), expected)


def test_attribution_is_null_without_conversions(spark):
    events = [
        make_event("20210101", 1, "purchase", "A"),
        make_event("20210101", 2, "session_start", "A"),
    ]
    result = attribution.markov_channel_attribution(make_cleaned_events(spark, events))
    assert tuples(result) == [("(not set)", 1, 0.0, None, None)]


def make_sparse_chain(num_states, seed=0):
    rng = np.random.default_rng(seed)
    for src in range(num_states):
        targets = rng.choice(num_states, 4, replace=False)
        yield from ((src, dst, rng.integers(1, 9), 0) for dst in targets.tolist())
        yield src, None, 4, rng.integers(0, 3)


def make_slow_converging_chain():
    """Yield a cycle that takes millions of steps to exit, a long path and a high-weight self-loop."""
    yield from ((n, (n + 1) % 4, 10**6, 0) for n in range(4))
    yield from ((n, n + 1, 2, 0) for n in range(4, 60))
    yield from [
        (3, None, 3, 1),
        (60, 0, 1, 0),
        (60, None, 1, 1),
        (60, 60, 10**9, 0),
        (61, 2, 2, 0),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [*make_sparse_chain(9)],
        [*make_sparse_chain(2000)],
        [*make_slow_converging_chain()],
    ],
    ids=["9", "2000", "slow"],
)
def test_expected_conversions_match_matrix_inversion(spark, rows):
    num_states = 1 + max(src for src, *_ in rows)
    flows = np.zeros((num_states, num_states))
    conversion_counts = np.zeros(num_states)
    for src, dst, count, conversions in rows:
        flows[src, src] += count
        conversion_counts[src] += conversions
        if dst is not None:
            flows[src, dst] -= count
    inverse = np.linalg.inv(flows)
    transitions = make_df(
        spark, rows, "src BIGINT, dst BIGINT, moves BIGINT, conversions BIGINT"
    )
    expected = (inverse @ conversion_counts / inverse.diagonal()).tolist()
    assert_rows(expected_conversions_by_state(transitions), enumerate(expected), 1e-10)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_browse_rank_matches_exact_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    views = tuples(run_sql(data_dir, "${product_views}"))
    transitions = [
        (a[3], b[3]) for a, b in pairwise(views) if a[:2] == b[:2] and a[3] != b[3]
    ]
    edges = [(*transition, count) for transition, count in Counter(transitions).items()]
    scores = compute_exact_pagerank(sorted({view[3] for view in views}), edges)
    out_counts, in_counts = (Counter(nodes) for nodes in zip(*transitions))
    expected = [
        (item, in_counts[item], out_counts[item], score)
        for item, score in scores.items()
    ]
    assert_rows(product_browse_rank(spark, data_dir), expected)


@pytest.mark.parametrize("query", [markov_channel_attribution, product_browse_rank])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
