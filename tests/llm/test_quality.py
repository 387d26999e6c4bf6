"""Tests for quality metrics against a Python reference, and for calibration risk bounds."""

import math
import random
import re
from collections import Counter

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df, tuples
from tillwork.llm import quality, queries
from tillwork.llm.quality import calibrate_rules, drop_low_quality, evaluate_quality
from tillwork.llm.risk_control import binomial_upper_bound, calibrate

LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


TEXT_FRAGMENTS = [
    "a ",
    "a a a a ",
    "b\n",
    "é",
    "🙂#",
    "\r",
    "\v",
    "\x1c",
    "\xa0",
    "\0",
    "abcdefgh",
    "\n",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(st.lists(TEXT_STRATEGY, min_size=1))
def test_text_metrics_match_reference(texts):
    for text, row in zip(
        texts, quality._compute_text_metrics([text.encode() for text in texts])
    ):
        assert (
            compute_reference_metrics(text).items()
            <= dict(zip(quality.METRIC_COLUMNS, row)).items()
        )


@pytest.mark.parametrize(
    "failures, trials", [(0, 1), (0, 200), (3, 50), (49, 50), (40, 900)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(failures, trials):
    p = binomial_upper_bound(failures, trials, 0.001)
    terms = (
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(failures + 1)
    )
    assert sum(terms) == pytest.approx(0.001, rel=1e-6)


def test_calibration_respects_risk_limit_in_every_stratum(spark):
    """Good scores are uniform, so cutoff c has a true false rejection rate of 1 - c.

    Bad scores lie in the top 30%, so exceeding the limit would reject more bad rows.
    """
    is_good = F.col("id") % 3 == 0
    scores = {
        rule: F.when(is_good, F.rand(seed)).otherwise(0.7 + 0.3 * F.rand(seed + 10))
        for seed, rule in enumerate("ab")
    }
    holdout_df = spark.range(0, 360_000, 1, 4).withColumns(
        {"stratum": F.expr("string(id DIV 9000)"), "good": is_good, **scores}
    )
    candidates = [n / 100 for n in range(70, 100)]
    strata = calibrate(
        holdout_df, {"a": candidates, "b": candidates}, 0.1, 0.95
    ).collect()
    assert len(strata) == 40
    for stratum in strata:
        assert (
            0.03 < 1 - math.prod(stratum.cutoffs.values()) <= stratum.risk_bound <= 0.1
        )


def test_multiple_testing_correction_requires_more_labels(spark):
    """At 5% risk and 95% confidence with no false rejections, one test needs 59 good rows.

    Two tests need 72.
    """

    def fit_cutoffs(n_good, candidates):
        rows = [("s", True, 0.0)] * n_good + [("s", False, 9.0)]
        holdout_df = make_df(spark, rows, "stratum string, good boolean, a double")
        return calibrate(holdout_df, {"a": candidates}, 0.05, 0.95).first().cutoffs

    assert [fit_cutoffs(58, [1]), fit_cutoffs(59, [1])] == [{}, {"a": 1}]
    assert [fit_cutoffs(71, [1, 2]), fit_cutoffs(72, [1, 2])] == [{}, {"a": 2}]


def test_cutoffs_are_calibrated_per_stratum(spark):
    def with_symbols(seed, count):
        return prose(seed, 40) + "#" * count

    # Ten symbols are acceptable in code but not in prose. The third stratum has no labels.
    dfs, labels = [], []
    for base_id, lang, n_symbols in ((0, "prose", 0), (1000, "code", 10)):
        texts = [
            (base_id + n, with_symbols(n, n_symbols + 10 * (n < 30)))
            for n in range(300)
        ]
        dfs.append(
            documents(spark, [*texts, (base_id + 999, with_symbols(0, 10))], lang)
        )
        labels += [(base_id + n, int(n >= 30)) for n in range(300)]
    docs = (
        dfs[0]
        .union(dfs[1])
        .union(documents(spark, [(2999, with_symbols(0, 99))], None))
    )
    is_kept = collect_by_doc_id(
        evaluate_quality(
            docs, calibrate_rules(docs, make_df(spark, labels, LABELS_SCHEMA))
        ),
        "kept",
    )
    assert all(is_kept[doc_id] == bool(label) for doc_id, label in labels)
    assert [is_kept[999], is_kept[1999], is_kept[2999]] == [False, True, True]


def test_base_rule_boundaries(spark):
    def with_repeated_span(n_words):
        return f"{prose(1, 15)} {prose(2, n_words - 30)} {prose(1, 15)}"

    docs = documents(
        spark,
        [prose(0, 19), prose(0, 20), with_repeated_span(100), with_repeated_span(99)],
    )
    verdicts_df = evaluate_quality(
        docs, calibrate_rules(docs, make_df(spark, [], LABELS_SCHEMA))
    )
    assert collect_by_doc_id(verdicts_df, "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_sample_document_metrics_match_reference(spark, sample_dir):
    verdicts = collect_by_doc_id(queries.quality_verdicts(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        assert (
            compute_reference_metrics(doc.text).items()
            <= verdicts[doc.doc_id].asDict().items()
        )


def test_calibration_generalizes_to_held_out_labels(spark, large_dir):
    docs = queries.read_table(spark, large_dir, "documents")
    labels = tuples(
        queries.read_table(spark, large_dir, "labels").select("doc_id", "quality")
    )
    random.Random(0).shuffle(labels)
    cutoffs_df = calibrate_rules(docs, make_df(spark, labels[1000:], LABELS_SCHEMA))
    is_kept = collect_by_doc_id(
        evaluate_quality(docs, cutoffs_df).filter("NOT base_failed"), "kept"
    )
    confusion_matrix = Counter(
        (label, is_kept[n]) for n, label in labels[:1000] if n in is_kept
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    cutoffs_df = calibrate_rules(
        docs, make_df(spark, [(1, 1), (1, 0), (2, None), (None, 0)], LABELS_SCHEMA)
    )
    assert tuples(cutoffs_df.select("stratum", "n_good", "n_bad")) == [("en", 2, 0)]
    assert evaluate_quality(docs, cutoffs_df).count() == docs.count()
    assert tuples(drop_low_quality(docs, cutoffs_df)) == tuples(
        docs.filter("length(text) > 100")
    )


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert (
        evaluate_quality(
            docs, calibrate_rules(docs, make_df(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
