"""Test ProbMinHash against its definition and clusters against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import tuples
from tillwork.llm import near_duplicates, queries
from tillwork.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillwork.llm.probminhash import weighted_shingles


def shingles(text):
    words = (text or "").lower().encode().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    pairs = Counter((x.get(key, 0), y.get(key, 0)) for key in x | y)
    return sum(
        count / sum(n * max(a / xi, b / yi) for (a, b), n in pairs.items())
        for (xi, yi), count in pairs.items()
        if xi and yi
    )


def brute_force_clusters(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in sets}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if (
            clusters[a] != clusters[b]
            and probability_jaccard(sets[a], sets[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if c == high else c for doc_id, c in clusters.items()
            }
    return clusters


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_text_variants():
    base, phrase = prose(0, 40), prose(1, 7)
    return [
        base,
        apply_random_edits(base, 1, 1),
        f"{base} {phrase}",
        f"{base} " + f"{phrase} " * 30,
        f"{phrase} " * 3,
        "two words",
        prose(2),
    ]


def test_similarities_match_definition_and_overlap_lower_bound_holds():
    texts = make_text_variants()
    sets = weighted_shingles([[text.encode()] for text in texts], 5)
    all_indices = np.arange(len(texts))
    for i, text in enumerate(texts):
        expected = [
            probability_jaccard(shingles(text), shingles(other)) for other in texts
        ]
        overlaps = np.array(
            [len(shingles(text).keys() & shingles(other)) for other in texts]
        )
        assert sets.similarities(i, all_indices) == pytest.approx(expected)
        for other, similarity in enumerate(expected):
            assert sets.needs(similarity)[[i, other]].sum() <= overlaps[other] + 1e-9


def test_signature_match_rate_approximates_similarity():
    texts = make_text_variants()
    signatures = weighted_shingles([[text.encode() for text in texts]], 5).signatures(
        8192
    )
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(shingles(texts[a]), shingles(texts[b]))
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.02
        )


def test_signature_is_independent_of_other_texts_in_chunk():
    texts = [text.encode() for text in make_text_variants()]
    per_text_buckets = [SimilarityConfig().buckets([text])[0] for text in texts]
    assert np.array_equal(per_text_buckets, SimilarityConfig().buckets(texts))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = prose(0, 129).split()
    texts = [" ".join(words[:n]) for n in (129, 104, 84, 67)]
    assert collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    ) == {
        **{0: 0, 1: 0, 2: 0},
        3: 3,
    }


@pytest.mark.parametrize("block_bytes", [4 << 20, 20_000])
def test_large_buckets_do_not_miss_duplicates(spark, block_bytes):
    base, passage = prose(0, 120), prose(1, 100)
    texts = [apply_random_edits(base, 1 + n % 5, n) for n in range(120)]
    # Add near-duplicate pairs among many texts that only share a long passage with them.
    texts += [
        f"{passage} {prose(100 + n // 2 if n < 30 else 200 + n, 20)} {n}"
        for n in range(90)
    ]
    texts += [base] * 40
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 60 < len(set(expected.values())) < 170
    result = cluster_near_duplicates(
        documents(spark, texts).repartition(5), block_bytes=block_bytes
    )
    assert collect_by_doc_id(result, "class_id") == expected


@pytest.fixture
def passes(monkeypatch):
    """Record the blocks in each verification pass, with the number of texts per block."""
    real_verify = near_duplicates._verified
    blocks_per_pass = []

    def spy_verify(blocks_df, texts, config):
        blocks_per_pass.append(
            blocks_df.groupBy("cell", "block", "leading").count().collect()
        )
        return real_verify(blocks_df, texts, config)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verify)
    return blocks_per_pass


@pytest.mark.parametrize(
    ("own_words", "extra", "class_count"),
    [(1, [], 1), (16, [], 1500), (16, [prose(0, 100)], 1)],
    ids=[
        "near copies",
        "shared boilerplate",
        "linked only through the bare boilerplate",
    ],
)
def test_hot_bucket_scales_linearly_with_small_tasks(
    spark, passes, own_words, extra, class_count
):
    texts = [
        f"{prose(0, 100)} {n}{prose(n + 1, own_words)}" for n in range(1500)
    ] + extra
    clusters = cluster_near_duplicates(documents(spark, texts), block_bytes=100_000)
    assert len(set(collect_by_doc_id(clusters, "class_id").values())) == class_count
    for blocks in passes:
        assert all(block.leading == 1 and block["count"] < 80 for block in blocks)
        assert sum(block["count"] for block in blocks) < 3 * len(texts)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    result = collect_by_doc_id(queries.duplicate_classes(spark, sample_dir))
    assert {n: row.class_id for n, row in result.items()} == brute_force_clusters(texts)
    assert all(row.kept == (n == row.class_id) for n, row in result.items())


def test_short_texts_require_identical_word_sequence(spark):
    texts = ["Two words", "two\n words", "two other", "words two", "two"]
    clusters = collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert clusters == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    clusters = collect_by_doc_id(cluster_near_duplicates(docs), "class_id")
    assert clusters == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(tuples(deduped_df)) <= set(
        tuples(docs)
    )
    assert [row[0] for row in tuples(deduped_df)] == [1, 2, 3, 6, 7, None, None]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
