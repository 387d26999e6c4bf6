"""Tests for surrogate formats, coreference and uniqueness. All personal data is synthetic."""

import hmac
import re
from ipaddress import IPv6Address

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import get_executed_plan, tuples
from tillwork.llm import queries, surrogates
from tillwork.llm.lexicon import GIVEN_NAMES
from tillwork.llm.surrogates import replace_personal_data

KEY = b"made up for the test"

FORMATS = {
    "Jo.Doe42@mail.example.com": r"[A-Z][a-z]\.[a-z]{3}\d\d@[a-z]{4}\.[a-z]{7}\.com",
    "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
    "+1 (202) 555-0147": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "202.555.0147": r"\d{3}\.\d{3}\.\d{4}",
    "+12025550147": r"\+1\d{10}",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "4111111111111111": r"4\d{15}",
    "4111-1111-1111-1111": r"4\d{3}(-\d{4}){3}",
    "3782 822463 10005": r"3\d{3} \d{6} \d{5}",
    "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "DE89370400440532013000": r"DE\d{20}",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    "192.0.2.77": r"(1\d\d|2[0-4]\d|25[0-4])\.\d\.\d\.\d\d",
    "2001:db8::8a2e:7": r"2001:[\da-f]{3}::[\da-f]{4}:[\da-f]",
    "2001:0DB8:0:0:0:0000:8A2E:0007": r"2001:0[\dA-F]{3}:0:0:0:0000:[\dA-F]{4}:000[\dA-F]",
    "fe80::1ff:fe23": r"fe80::[\da-f]{3}:[\da-f]{4}",
}


def replaced(spark, texts, key=KEY):
    text_by_id = collect_by_doc_id(
        replace_personal_data(documents(spark, texts), key), "text"
    )
    return [text_by_id[n] for n in range(len(texts))]


def passes_luhn(card):
    digits = map(int, reversed(card.replace(" ", "")))
    return (
        sum(sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def surrogate_of(spark):
    texts = replaced(
        spark, [f"🙂 see {mention}, or\n{mention}." for mention in FORMATS]
    )
    return {
        m: re.fullmatch(r"🙂 see (.*), or\n\1\.", text)[1]
        for m, text in zip(FORMATS, texts)
    }


@pytest.mark.parametrize("mention", FORMATS)
def test_surrogates_preserve_format(surrogate_of, mention):
    assert surrogate_of[mention] != mention
    assert re.fullmatch(FORMATS[mention], surrogate_of[mention])


def test_check_digits_are_valid(surrogate_of):
    for card in ("4111111111111111", "3782 822463 10005"):
        assert passes_luhn(surrogate_of[card])
    for account in ("GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"):
        iban = surrogate_of[account].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_format_variants_map_to_same_surrogate(surrogate_of):
    for variants in (
        ("+1 (202) 555-0147", "202.555.0147", "+12025550147"),
        ("4111111111111111", "4111-1111-1111-1111"),
    ):
        assert len({re.sub(r"\D", "", surrogate_of[v])[-10:] for v in variants}) == 1


def test_compressed_and_expanded_ipv6_map_to_same_surrogate(surrogate_of):
    compressed = surrogate_of["2001:db8::8a2e:7"]
    expanded = surrogate_of["2001:0DB8:0:0:0:0000:8A2E:0007"]
    assert IPv6Address(compressed) == IPv6Address(expanded)


def test_names_preserve_gender_script_and_coreference(spark):
    latin, other_doc, cyrillic, greek = replaced(
        spark,
        [
            "Prof. Dr. Anna Quill met John O'Hara. Later Quill thanked Anna.",
            "Ask Ms Quill.",
            "Ольга Петрова и Иван Сидоров",
            "Ελένη Παπαδάκη και Νικόλαος Παπαδάκης",
        ],
    )
    pattern = r"Prof\. Dr\. (\w+) ([A-Z][a-z]+) met (\w+) ([A-Z][a-z]+)\. Later \2 thanked \1\."
    female_name, surname, male_name, other_surname = re.fullmatch(
        pattern, latin
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        len({female_name, surname, male_name, other_surname, "Anna", "Quill", "John"})
        == 7
    )
    assert other_doc == f"Ask Ms {surname}."
    for script, text, pattern in (
        ("Cyrillic", cyrillic, r"(\w+) [А-Я][а-я]+а и (\w+) [А-Я][а-я]+[вн]"),
        ("Greek", greek, r"(\w+) [Α-Ω][ά-ώ]+ου και (\w+) [Α-Ω][ά-ώ]+ς"),
    ):
        female_name, male_name = re.fullmatch(pattern, text).groups()
        assert (
            female_name in GIVEN_NAMES[script, "female"]
            and male_name in GIVEN_NAMES[script, "male"]
        )


def test_surnames_are_detected_after_initials_and_particles(spark):
    prefixes = [
        "Ms",
        "Dr. J.",
        "Prof. J.R. K.",
        "Mr van der",
        "Señora de la",
        "Dr. A. von",
    ]
    baseline, *variants, with_middle_initial = replaced(
        spark, [*(f"{prefix} Quill" for prefix in prefixes), "John F. Quill"]
    )
    surname = baseline.split()[-1]
    assert surname != "Quill" and variants == [
        f"{prefix} {surname}" for prefix in prefixes[1:]
    ]
    assert re.fullmatch(rf"(?!John)\w+ F\. {surname}", with_middle_initial)


def test_uppercase_name_maps_to_same_surrogate(spark):
    names = ["Anna Quill", "José O'Hara", "Ольга Петрова", "Νικόλαος Παπαδάκης"]
    texts = replaced(spark, [f"{name.upper()}\nby {name}" for name in names])
    for name, text in zip(names, texts):
        heading, byline = text.split("\nby ")
        assert heading == byline.upper() and not set(byline.split()) & set(name.split())


def test_text_resembling_pii_is_unchanged(spark):
    texts = [
        "order 4111111111111112 and DE00370400440532013000 fail their checksums",
        "version 1.2.3.4.5, 300.1.1.1, 2021-03-04, pages 100-2000, 3.4111111111111111",
        "Licensed under the Apache License, Version 2.0. Annals of Drama @home",
        "feed::add at 2021:03:04 12:30:45, 2001::a::b, 2001:1:2:3:4:5:6:7:8",
    ]
    assert replaced(spark, texts) == texts


def test_surrogates_depend_on_key_but_not_partitioning(spark, settings):
    texts = [f"user{n}@example.org" for n in range(30)]
    baseline = replaced(spark, texts)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert replaced(spark, texts[::-1]) == baseline[::-1]
    assert not set(replaced(spark, texts, b"another")) & set(baseline)


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    texts = [f"{n // 100}.{n // 10 % 10}.{n % 10}.1" for n in range(1000)]
    texts += [f"{n // 10}@{n % 10}.org" for n in range(100)]
    texts += [f"fe80::{n:x}" for n in range(16)]
    results = replaced(spark, texts)
    assert len({*map(IPv6Address, [*results[-16:], *texts[-16:]])}) == 32
    assert len({*results, *texts}) == 2 * len(texts)


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_seeds_are_standard_hmacs(spark, key):
    seed = spark.range(1).select(surrogates._hmac(key, F.lit("é"))).first()[0]
    assert seed == hmac.digest(key, "é".encode(), "sha256")


def test_replaces_only_pii_in_sample_documents(spark, sample_dir):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    result_df = queries.surrogate_texts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    rows_by_id = collect_by_doc_id(result_df)
    pairs = set()
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        text, mentions = rows_by_id[doc.doc_id].text, re.findall(pii_pattern, doc.text)
        assert re.split(pii_pattern, text) == re.split(pii_pattern, doc.text)
        changes = [
            (a, b) for a, b in zip(mentions, re.findall(pii_pattern, text)) if a != b
        ]
        valid = [
            mention
            for mention in mentions
            if not mention.isdigit() or passes_luhn(mention)
        ]
        assert [old for old, _ in changes] == valid
        assert rows_by_id[doc.doc_id].n_replaced == len(changes)
        pairs.update(changes)
    assert len(pairs) > 20 and len(
        {value for pair in pairs for value in pair}
    ) == 2 * len(pairs)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert tuples(replace_personal_data(docs, KEY)) == tuples(docs)

    docs_with_email = docs.withColumn(
        "text", F.concat("text", F.lit(" me@example.org"))
    )
    result_df = replace_personal_data(docs_with_email, KEY, report="kind")
    surrogate = result_df.where("doc_id = 4").first().text
    expected_df = docs.withColumn(
        "text", F.concat("text", F.lit(surrogate))
    ).withColumn(
        "kind", F.when(F.isnull("text"), F.array()).otherwise(F.lit(["email"]))
    )
    assert "example" not in surrogate and tuples(result_df) == tuples(expected_df)


def test_long_text_with_many_mentions(spark):
    text = (
        "".join(f"{prose(n, 5)} u{n}@example.org " for n in range(5000))
        + "a." * 200_000
    )
    (result,) = replaced(spark, [text])
    assert len(result) == len(text) and "example" not in result


def test_empty_table(spark):
    assert replaced(spark, []) == []
