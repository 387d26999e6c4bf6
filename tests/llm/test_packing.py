"""Test bucket boundaries against exhaustive search and that batches decode to the input texts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import tuples
from tillwork.llm import queries
from tillwork.llm.packing import (
    find_optimal_boundaries,
    build_padded_batches,
    plan_batches,
)
from tillwork.llm.tokens import load_tokenizer, tokenize_documents


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def padded_size(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= n) for n, count in histogram.items()
    )


def test_boundaries_minimize_padding():
    rng = random.Random(0)
    for _ in range(300):
        lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 10)))
        histogram = {n: rng.choice([1, 1, 2, 7, 10**18]) for n in lengths}
        num_buckets = rng.randint(1, 6)
        candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
        min_size = min(
            padded_size(histogram, [*splits, lengths[-1]]) for splits in candidates
        )
        boundaries = find_optimal_boundaries(histogram, num_buckets)
        assert (
            len(boundaries) <= num_buckets
            and padded_size(histogram, boundaries) == min_size
        )


def test_batches_round_trip_to_original_texts(spark, tokenizer):
    texts = [prose(n, n * n % 70) for n in range(60)] + ["<|endoftext|> 漢字 🙂\n\n"]
    sequences = tokenize_documents(
        documents(spark, texts), tokenizer, max_length=64, with_ids=True
    )
    plan = plan_batches(sequences, buckets=4, token_budget=256)
    matrices = {
        row.batch_id: row.input_ids
        for row in build_padded_batches(plan, pad_id=-1).collect()
    }
    assert all(
        len(set(map(len, m))) == 1 and len(m) * len(m[0]) <= 256
        for m in matrices.values()
    )

    tokens_by_doc = defaultdict(list)
    for row in plan.orderBy("doc_id", "piece").collect():
        assert row.token_start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += [
            n for n in matrices[row.batch_id][row.batch_slot] if n >= 0
        ]
    assert all(
        ids.index(tokenizer.eot_token) == len(ids) - 1 for ids in tokens_by_doc.values()
    )
    assert [tokenizer.decode(ids[:-1]) for ids in tokens_by_doc.values()] == texts


def test_sample_plan_has_minimal_padding_and_contiguous_batches(spark, sample_dir):
    plan = queries.length_bucket_batches(spark, sample_dir).collect()
    boundaries = find_optimal_boundaries(Counter(row.n_tokens for row in plan), 16)
    batches = defaultdict(list)
    for row in plan:
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.batch_slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots))) and len(slots) * length <= 65_536
        )
        assert len(slots) == 65_536 // length or (batch_id + 1, length) not in batches


def test_plan_depends_on_seed_but_not_partitioning(spark, tokenizer):
    sequences = tokenize_documents(
        documents(spark, ["all of one length"] * 200), tokenizer
    )
    plans = [
        tuples(
            plan_batches(
                sequences.repartition(num_partitions), token_budget=50, seed=seed
            )
        )
        for num_partitions, seed in ((1, 0), (7, 0), (7, 1))
    ]
    assert plans[0] == plans[1] != plans[2]


def test_long_texts_are_tokenized_without_truncation(spark, tokenizer):
    long_text = prose(0, 80_000)
    sequences = tokenize_documents(
        documents(spark, [long_text, " " * 2_000_000]), tokenizer
    )
    counts = tuples(sequences.groupBy("doc_id").sum("n_tokens"))
    assert counts == [
        (0, len(tokenizer.encode_ordinary(long_text)) + 1),
        (1, 2_000_001),
    ]


def test_sequence_exceeding_token_budget_raises(spark, tokenizer):
    with pytest.raises(ValueError, match="from 1 to 10 tokens"):
        plan_batches(
            tokenize_documents(documents(spark, [prose(0)]), tokenizer), token_budget=10
        )


def test_edge_case_rows(spark, tokenizer):
    docs = make_edge_case_documents(spark)
    plan = plan_batches(tokenize_documents(docs, tokenizer)).collect()
    assert len({(row.batch_id, row.batch_slot) for row in plan}) == len(plan)
    expected = sum(
        len(tokenizer.encode_ordinary(row.text or "")) + 1 for row in docs.collect()
    )
    assert sum(row.n_tokens for row in plan) == expected


def test_empty_table(spark, tokenizer):
    assert (
        plan_batches(tokenize_documents(documents(spark, []), tokenizer)).collect()
        == []
    )
