"""Tests for detecting verbatim and re-parameterised leaks of synthetic benchmark questions."""

import re

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df, shuffled, tuples
from tillwork.llm import queries
from tillwork.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    with_templates,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market with {b} and then {y} {unit} back along the river. "
    "If {c} rests after the first {z} {unit}, how far does {b} still have to go?"
)
ORIGINAL_PARAMS = dict(a="Mary", b="Okonkwo", c="Mary", x=3, y=4.5, z=3, unit="miles")
CHANGED_PARAMS = dict(
    a="Peter", b="Zoë", c="Peter", x="1,200", y="six", z="1,200", unit="km"
)


def collect_contamination_flags(spark, texts, items, config=ContaminationConfig()):
    docs = documents(
        spark, [f"{prose('before')}.\n{text}\n{prose('after')}" for text in texts]
    )
    leaks = find_leaks(
        docs, make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA), config
    )
    return flag_contaminated(docs, leaks).orderBy("doc_id").collect()


def test_templates_mask_names_numbers_and_units(spark):
    docs = documents(
        spark, ["Zoë owes anna $1,200.50 for 3kWh. Twelve days! If 2 of 漢字"]
    )
    assert " ".join(with_templates(docs).first().template) == (
        "<name> owes <name> <unit> <number> for <number> <unit> <number> <unit> if <number> of 漢 字"
    )


def test_words_are_not_split_on_combining_marks_or_caseless_letters(spark):
    text = "Cafe\u0301s abcאבג אבגabc हिन्दी  aʰb x漢y end"
    words = with_templates(documents(spark, [text])).first().words
    assert words == [*text.lower().split()[:5], "x", "漢", "y", "end"]


def test_detects_unknown_names_and_units_in_short_sentences(spark):
    question = (
        "{0} has {2} {4}. {1} takes {3} {4} away. {0} is sad. What is left for {0}?"
    )
    variant = question.format("Kwame", "Xiadani", 12, 7, "mangoes")
    (row,) = collect_contamination_flags(
        spark, [variant], [question.format("Tom", "Zed", 5, 3, "apples")]
    )
    # The first four words are not covered: they only occur in n-grams that are mostly slots.
    assert row[1:] == (True, [0], 13 / 17, True)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_detects_verbatim_copies_and_consistent_variants(spark, broadcast_bytes):
    item = QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)
    verbatim = [
        item,
        item.lower(),
        item.upper(),
        item.title(),
        item.replace(" ", "  \n"),
    ]
    texts = [
        *verbatim,
        QUESTION_TEMPLATE.format(**CHANGED_PARAMS),
        "Mary walks 3 miles to the market.",
    ]
    flags = collect_contamination_flags(
        spark,
        texts,
        [prose(99), item],
        ContaminationConfig(broadcast_bytes=broadcast_bytes),
    )
    assert [row[1:] for row in flags] == [
        *[(True, [1], 1.0, False)] * len(verbatim),
        (True, [1], 1.0, True),
        (False, [], 0.0, False),
    ]


def test_corpus_is_not_shuffled_when_benchmark_exceeds_broadcast_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = f"{prose(0, 20_000)} {prose(1)}"
    with shuffled(spark) as shuffle_metrics:
        assert collect_contamination_flags(
            spark, [text], [prose(1)], ContaminationConfig(broadcast_bytes=0)
        )[0].contaminated
    assert shuffle_metrics["bytes"] < len(text)


def test_variants_with_inconsistent_slots_are_not_flagged(spark):
    changes = [{"c": "Laura"}, {"z": 7}, {"b": "Peter"}, {"y": "1,200"}]
    texts = [QUESTION_TEMPLATE.format(**CHANGED_PARAMS | change) for change in changes]
    flags = collect_contamination_flags(
        spark,
        texts,
        [QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)],
        ContaminationConfig(min_consistency=1),
    )
    assert [row.contaminated for row in flags] == [False, False, False, True]


def test_default_config_tolerates_one_inconsistent_slot_in_ten(spark):
    texts = [
        QUESTION_TEMPLATE.format(**CHANGED_PARAMS | change)
        for change in ({"z": 7}, {"z": 7, "c": "Laura"})
    ]
    assert [
        row.contaminated
        for row in collect_contamination_flags(
            spark, texts, [QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)]
        )
    ] == [
        True,
        False,
    ]


def test_partial_match_requires_thirteen_words_or_half_of_item(spark):
    long = prose(100, 60).split()
    short = prose(101, 20).split()
    parts = [
        long[5:17],
        long[5:18],
        short[:9],
        short[:10],
        [*long[:30], "inserted", *long[30:]],
    ]
    flags = collect_contamination_flags(
        spark, list(map(" ".join, parts)), [" ".join(long), " ".join(short)]
    )
    assert [row.coverage for row in flags] == [0, 13 / 60, 0, 0.5, 1]


def test_short_and_numeric_items_require_verbatim_match(spark):
    items = ["Which planet is the largest?", "Why not?", "2 3 5 7 11 13 17 19 23"]
    texts = [*items, "Which planet is the smallest?", "1 2 3 4 5 6 7 8 9"]
    assert [
        row.item_ids for row in collect_contamination_flags(spark, texts, items)
    ] == [[0], [], [2], [], []]


def test_sample_flags_match_brute_force_search(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return [tuple(words[n : n + 8]) for n in range(len(words) - 7)]

    benchmark = (
        queries.read_table(spark, sample_dir, "benchmark").orderBy("item_id").collect()
    )
    ngrams_by_item = {item.item_id: extract_ngrams(item.text) for item in benchmark}
    actual = collect_by_doc_id(
        queries.contamination_flags(spark, sample_dir), "item_ids"
    )
    assert any(actual.values())
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        doc_ngrams, expected = set(extract_ngrams(doc.text)), []
        for item_id, ngrams in ngrams_by_item.items():
            covered = {
                n + k for n, g in enumerate(ngrams) if g in doc_ngrams for k in range(8)
            }
            expected += [item_id] * (len(covered) >= min(13, (len(ngrams) + 7) / 2))
        assert actual[doc.doc_id] == expected


def test_multi_word_number_fills_one_slot(spark):
    question = (
        "A farm keeps {} hens and sells {} of them, then buys {} more. How many remain?"
    )
    benchmark = make_df(spark, [(1, question.format(90, 12, 5))], BENCHMARK_SCHEMA)
    values = [
        ("forty-two", "Twenty One", "sixty-six"),
        ("1.5 million", "six hundred thousand", "one hundred"),
        ("sixty sixpences", "two hundredths", "thirty oneself"),
    ]
    leaks = find_leaks(
        documents(spark, [question.format(*row) for row in values]), benchmark
    )
    actual = leaks.select("doc_id", "coverage", "reparameterised")
    assert tuples(actual) == [(0, 1.0, True), (1, 1.0, True)]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    long_text_suffix = " ".join(prose(6, 150_000).split()[-20:])
    items = [(1, prose(22))] * 2 + [
        (None, prose(8)),
        (2, None),
        (3, ""),
        (4, long_text_suffix),
    ]
    leaks = find_leaks(docs, make_df(spark, items, BENCHMARK_SCHEMA))
    assert tuples(leaks.select("doc_id", "item_id")) == [(2, 1), (6, 4), (None, None)]
    assert tuples(flag_contaminated(docs, leaks).groupBy("contaminated").count()) == [
        (False, 8),
        (True, 3),
    ]
    expected = [
        row
        for row in tuples(docs)
        if row[0] != 6 and row[1] not in (prose(22), prose(8))
    ]
    assert tuples(drop_contaminated(docs, leaks)) == expected


def test_empty_tables(spark):
    assert collect_contamination_flags(spark, [], [prose(0)]) == []
    assert [
        row.contaminated for row in collect_contamination_flags(spark, ["any text"], [])
    ] == [False]
