"""Test language profiles and distances against a reference implementation, plus holdout accuracy."""

import sys
import zlib
from collections import Counter
from functools import reduce
from unittest.mock import Mock

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
)
from tests.support import make_df, tuples
from tillwork.llm import language, queries
from tillwork.llm.language import identify_languages, learn_profiles

SAMPLES = {
    "de": "Der Hund läuft über die Straße, und die Kinder spielen zwischen den Häusern.",
    "en": "The dog runs across the street, and the children play between the houses.",
    "ru": "Собака бежит через улицу, а дети играют между домами.",
    "zh": "狗跑过街道，孩子们在房子之间玩耍。",
}


def build_ngram_profile(text, size):
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        [{"lang": lang, "text": text} for lang, text in SAMPLES.items()],
        DOCUMENTS_SCHEMA,
    )


def test_scores_match_reference_out_of_place_distances(spark, labelled):
    texts = [
        "THE children   RUN!",
        "die Kinder, 42 Hunde",
        "дети бегут",
        "孩子们跑",
        "ԱԲԳ",
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), learn_profiles(labelled, 80), 30)
    )
    for doc_id, text in enumerate(texts):
        doc_profile, scores = build_ngram_profile(text, 30), {}
        for lang, sample in SAMPLES.items():
            lang_profile = build_ngram_profile(sample, 80)
            distance = sum(
                abs(lang_profile.index(g) - n) if g in lang_profile else 80
                for n, g in enumerate(doc_profile)
            )
            scores[lang] = 1 - distance / (80 * len(doc_profile))
        second_best, best = sorted(scores.values())[-2:]
        assert predictions[doc_id].lang_pred == max(scores, key=scores.get)
        assert predictions[doc_id][2:] == pytest.approx((best, best - second_best))
    assert [predictions[n].lang_pred for n in range(5)] == [
        "en",
        "de",
        "ru",
        "zh",
        "de",
    ]


def test_prediction_uses_full_text(spark, labelled):
    text = f"{SAMPLES['en']} " * 2_000 + f"{SAMPLES['ru']} " * 20_000
    predictions = identify_languages(
        documents(spark, [text]), learn_profiles(labelled), 50
    )
    assert predictions.first().lang_pred == "ru"


def test_ngram_counts_are_exact_for_long_text():
    ngrams, counts = language._count_ngrams(b"abcdef ")
    long_ngrams, long_counts = language._count_ngrams(b"abcdef " * 400_000)
    assert list(long_ngrams) == list(ngrams) and list(long_counts) == list(
        400_000 * counts
    )


def test_classifies_each_character_once_and_sorts_one_window_per_position(monkeypatch):
    unique_spy = Mock(wraps=np.unique)
    pattern_spy = Mock(wraps=language._BETWEEN_WORDS)
    monkeypatch.setattr(np, "unique", unique_spy)
    monkeypatch.setattr(language, "_BETWEEN_WORDS", pattern_spy)
    text = SAMPLES["de"] * 100
    language._count_ngrams(text.encode())
    assert sum(len(call.args[0]) for call in unique_spy.call_args_list) < 1.1 * len(
        text
    )
    assert sum(len(call.args[1]) for call in pattern_spy.sub.call_args_list) == len(
        set(text)
    )


@pytest.mark.parametrize("ending", ["", " ΟΔΟΣ.Σ ΣΑΣ'Α İZMİR"])
def test_ngram_counts_match_per_word_lowercasing_for_all_characters(ending):
    code_points = "".join(map(chr, range(sys.maxunicode)))
    text = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", code_points) + ending
    words = [f" {word.lower()} " for word in regex.findall(r"[\p{L}\p{M}]+", text)]
    expected = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del expected[" "]
    encoded = (
        reduce(lambda acc, code: acc << 21 | code, map(ord, ngram))
        for ngram in expected
    )
    ngrams, counts = language._count_ngrams(text.encode())
    assert [*zip(ngrams.tolist(), counts.tolist())] == sorted(
        zip(encoded, expected.values())
    )


def test_prediction_is_independent_of_other_texts_in_batch(labelled):
    index = language._ProfileIndex(learn_profiles(labelled).toArrow(), 30)
    # The invalid UTF-8 sequences are synthetic.
    edge_cases = [
        b"",
        b"42",
        b"a",
        b"a",
        b"the\xc3",
        b"\xa4nder",
        "\u0301".encode(),
        "ΟΔΟΣ".encode(),
    ]
    cjk_chars = "".join(map(chr, range(0x4E00, 0x9FFF)))
    long_text = SAMPLES["en"] * 15_000 + SAMPLES["ru"] * 30_000
    texts = [*edge_cases, *map(str.encode, SAMPLES.values())] * 10
    texts[40:40] = [cjk_chars.encode(), long_text.encode(), *[b""] * 100]
    assert index.nearest(texts) == [index.nearest([text])[0] for text in texts]


def test_margin_equals_score_with_single_language(spark, labelled):
    profiles = learn_profiles(labelled.filter("lang = 'en'"))
    prediction = identify_languages(documents(spark, ["the street"]), profiles).first()
    assert prediction.lang_pred == "en" and prediction.margin == prediction.score > 0


def test_texts_without_letters_are_undetermined(spark, labelled):
    docs = documents(spark, [None, "", "12 + 3 = ½", "\u0301 🙂"])
    predictions = identify_languages(docs, learn_profiles(labelled))
    assert {row[1:] for row in predictions.collect()} == {("und", 0.0, 0.0)}


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    labels = collect_by_doc_id(docs, "lang")
    predictions = queries.language_predictions(spark, sample_dir)
    held_out = [row for row in predictions.collect() if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    relabelled = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert tuples(queries.language_predictions(spark, str(tmp_path))) == tuples(
        predictions
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    predictions = identify_languages(docs, learn_profiles(docs)).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        3,
        4,
        5,
        None,
    }


def test_empty_tables(spark, labelled):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, learn_profiles(labelled)).collect() == []
    assert (
        identify_languages(labelled, learn_profiles(empty_df)).first().lang_pred
        == "und"
    )
