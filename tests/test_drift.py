"""Test the schema drift audit against a recursive traversal of each JSON payload."""

import json
from collections import defaultdict

import pytest

from tests.support import LOADED_AT, make_df, tuples
from tillwork import inputs, schemas
from tillwork.quality import drift, queries

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean"}


def walk_json(path, value):
    if value is not None:
        yield path, JSON_TYPES.get(type(value), "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk_json(f"{path}.{name}", member)
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(f"{path}[]", element)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_counts_all_non_null_json_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    occurrences_by_field = defaultdict(list)
    for line_id, _, received_at, payload in tuples(inputs.event_feed(spark, data_dir)):
        try:
            members = json.loads(payload).items()
        except (AttributeError, TypeError, ValueError):
            continue
        for field in (field for member in members for field in walk_json(*member)):
            occurrences_by_field[field].append((received_at, line_id))
    assert tuples(queries.feed_schema_drift(spark, data_dir).drop("status")) == [
        (
            *field,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for field, occurrences in sorted(occurrences_by_field.items())
    ]


def collect_schema_drift(spark, *payloads):
    feed_df = make_df(
        spark,
        [(1, "feed", LOADED_AT, payload) for payload in payloads],
        schemas.EVENT_FEED_SCHEMA,
    )
    return tuples(drift.feed_schema_drift(feed_df).drop("first_seen", "last_seen"))


def test_statuses_with_escapes_duplicate_keys_and_empty_containers(spark):
    line = r"""{"geo": 1, "g\u0065o": {}, "geo.country": "x", "Geo": null, "": {"a b": true},
                "items": [{"price": 1e400}, {"price": "2"}, null, {"price": 3}, []]}"""
    assert collect_schema_drift(spark, line, line, f"[{line}]", f"{line} x") == [
        ("", "object", "unknown", 2, 2),
        (".a b", "boolean", "unknown", 2, 2),
        ("geo", "object", "ok", 2, 2),
        ("geo.country", "string", "ok", 2, 2),
        ("items", "array", "ok", 2, 2),
        ("items[]", "array", "mismatch", 2, 2),
        ("items[]", "object", "ok", 6, 2),
        ("items[].price", "number", "ok", 4, 2),
        ("items[].price", "string", "mismatch", 2, 2),
    ]


def test_handles_deeply_nested_json(spark):
    result = collect_schema_drift(spark, '{"a":' * 70 + "1" + "}" * 70, '{"a": {}}')
    assert len(result) == 70 and result[0] == ("a", "object", "unknown", 2, 2)
    assert result[-1] == (".".join("a" * 70), "number", "unknown", 1, 1)
