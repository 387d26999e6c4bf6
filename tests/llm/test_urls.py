"""Tests for explicit rule edge cases, and for mined rules against exhaustive search.

All URLs are synthetic.
"""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, prose
from tests.support import make_df, tuples
from tillwork.llm import queries
from tillwork.llm.urls import classify_urls, mine_block_rules

PAGES_SCHEMA = "page_id long, url string"
URL_RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed, count):
    """Generate (url, blocked) rows, blocking host "casino", and host "free" with path "pills"."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["casino", "free", "news", "shop"])
        path = rng.sample(["pills", *"abcd"], 2)
        blocked = host == "casino" or (host == "free" and "pills" in path)
        rows.append(
            (f"https://{host}.test/{'/'.join(path)}/{rng.randrange(999)}", blocked)
        )
    return rows


def test_mined_rules_match_exhaustive_search(spark):
    rows = [
        (url, blocked != (n % 25 == 0))
        for n, (url, blocked) in enumerate(make_labelled_urls(0, 600))
    ]
    labels_by_rule = {}
    for url, blocked in rows:
        host, _, path = url.removeprefix("https://").partition("/")
        tokens = [f"host:{w}" for w in host.split(".")] + [
            f"path:{w}" for w in path.split("/")[:2]
        ]
        for rule in (
            rule for n in (1, 2, 3) for rule in combinations(sorted(tokens), n)
        ):
            labels_by_rule.setdefault(rule, []).append(blocked)
    candidates = {
        r: labels
        for r, labels in labels_by_rule.items()
        if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.9
    }
    expected = [
        (list(rule), sum(labels), sum(labels) / len(labels))
        for rule, labels in sorted(candidates.items())
        if not any(set(other) < set(rule) for other in candidates)
    ]
    mined_rules = mine_block_rules(
        make_df(spark, rows, LABELLED_URLS_SCHEMA), min_count=10, min_confidence=0.9
    )
    assert tuples(mined_rules.select("rule", "support", "confidence")) == expected
    assert [rule for rule, *_ in expected] == [
        ["host:casino"],
        ["host:free", "path:pills"],
    ]


def test_mined_rules_classify_unseen_urls_unless_explicit_rule_matches(spark):
    mined_rules = mine_block_rules(
        make_df(spark, make_labelled_urls(0, 400), LABELLED_URLS_SCHEMA)
    )
    holdout = [
        *make_labelled_urls(1, 200),
        ("http://CASINO.other/", True),
        ("http://casino.test/help", False),
    ]
    pages = make_df(
        spark, [(n, url) for n, (url, _) in enumerate(holdout)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages,
        make_df(spark, [("casino.test", "/help", "allow")], URL_RULES_SCHEMA),
        mined_rules,
    )
    predictions = [
        row.verdict == "block" for row in classified_df.orderBy("page_id").collect()
    ]
    assert predictions == [blocked for _, blocked in holdout]


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    long_url = "http://spam.test/" + prose(0, 300).replace(" ", "/")
    mined_rules = mine_block_rules(
        make_df(
            spark,
            [(long_url, True)] * 200 + make_labelled_urls(0, 400),
            LABELLED_URLS_SCHEMA,
        )
    )
    classified_df = classify_urls(
        make_df(spark, [(1, long_url)], PAGES_SCHEMA),
        make_df(spark, [], URL_RULES_SCHEMA),
        mined_rules,
    )
    expected = {"host:casino", "host:free path:pills", "host:spam"}
    expected |= {f"path:{word}" for word in prose(0, 300).split()}
    assert {" ".join(row.rule) for row in mined_rules.collect()} == expected
    assert classified_df.first().verdict == "block"


@pytest.mark.parametrize("one_in", [1, 2])
def test_mining_is_robust_to_many_uninformative_tokens(spark, one_in):
    tracking_query = "?" + prose(0, 30).replace(" ", "&")
    rows = [
        (url + tracking_query * (n % one_in == 0), b)
        for n, (url, b) in enumerate(make_labelled_urls(0, 600))
    ]
    min_support = sum("free" in url and "pills" in url for url, _ in rows)
    mined_rules = mine_block_rules(
        make_df(spark, rows, LABELLED_URLS_SCHEMA), min_count=min_support
    )
    assert tuples(mined_rules.select("rule")) == [
        (["host:casino"],),
        (["host:free", "path:pills"],),
    ]


CASES = [
    ("https://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?a=/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("x://com/de/\n://a.org/", "com", "/de/\n://a.org/", "com/de/"),
    ("http://É.com/fr/", "É.com", "/fr/", "com/fr/"),
    ("http://a.com/fr", "a.com", "/fr", None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_parses_host_and_path_and_matches_longest_explicit_rule(spark, tmp_path):
    pages = make_df(spark, [(n, case[0]) for n, case in enumerate(CASES)], PAGES_SCHEMA)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row[1:4] for row in verdicts] == [case[1:] for case in CASES]
    assert [row.page_id for row in verdicts if row.verdict == "block"] == [0, 1, 8]


def test_mining_recovers_blocklist_from_sample_pages(spark, large_dir):
    verdicts = queries.url_verdicts(spark, large_dir).collect()
    assert len(verdicts) == queries.read_table(spark, large_dir, "pages").count()
    for row in verdicts:
        if row.rule in ("com/de/", "example.org/es/"):
            assert re.search("path:(de|es)", row.mined_rule)
        elif row.rule is None:
            assert (row.verdict == "block") == (row.mined_rule is not None)


@pytest.mark.parametrize(
    "labelled", [[], [(None, True)] * 9, [("http://a.test/", None)] * 9]
)
def test_edge_case_rows_and_empty_tables(spark, labelled):
    mined_rules = mine_block_rules(make_df(spark, labelled, LABELLED_URLS_SCHEMA))
    assert mined_rules.count() == 0
    explicit_rules = [
        ("a.test", "/", "allow"),
        ("a.test", "/", "block"),
        (None, "/", "block"),
    ]
    explicit_rules = make_df(spark, explicit_rules, URL_RULES_SCHEMA)
    rows = [(1, "http://a.test/")] * 2 + [(2, "http://" + "b." * 100_000), (None, None)]
    conflicting_columns = {
        name: F.lit(0) for name in [*CONFLICTING_COLUMN_NAMES, "host", "rule"]
    }
    pages = make_df(spark, rows, PAGES_SCHEMA).withColumns(conflicting_columns)
    verdicts = tuples(
        classify_urls(pages, explicit_rules, mined_rules).select("page_id", "verdict")
    )
    assert verdicts == [(1, "block"), (1, "block"), (2, "allow"), (None, "allow")]
    assert classify_urls(pages.limit(0), explicit_rules, mined_rules).collect() == []
