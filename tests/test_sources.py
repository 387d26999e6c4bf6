"""Tests for CSV reports, the JSON feed, keyed tables and scratch storage."""

import csv
import json
import random
from contextlib import ExitStack
from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import messy
from tests.support import LOADED_AT, assert_rows, make_df, tuples
from tillwork import inputs, schemas
from tillwork.operators.graphs import connected_components
from tillwork.plans.feed import FeedTables, ingest_feed
from tillwork.sources import files, scratch
from tillwork.sources.feed import parse_feed
from tillwork.sources.reports import ReportFolder
from tillwork.sources.settings import default_settings
from tillwork.sources.versioned import KeyedTable, VersionedTable

TITLE = "Top Products"


@pytest.fixture
def reports(spark, tmp_path):
    return ReportFolder(spark, str(tmp_path))


def read_part_files(reports):
    """Yield the rows of each CSV part file in the report, without using Spark."""
    for path in sorted(Path(reports.folder(TITLE)).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            yield list(csv.reader(csv_file))


def test_publish_formats_cells_as_plain_text(spark, reports):
    timestamp = datetime(2021, 1, 2, 0, 30, tzinfo=timezone.utc)
    rows = [
        (date(2021, 1, 1), timestamp, 12345678.9, 7),
        (date(2020, 1, 1), None, None, None),
    ]
    schema = "day DATE, moment TIMESTAMP, money DOUBLE, n BIGINT"
    assert reports.publish(TITLE, make_df(spark, rows, schema)) == 2
    assert list(read_part_files(reports)) == [
        [
            ["day", "moment", "money", "n"],
            ["2020-01-01", "", "", ""],
            ["2021-01-01", "2021-01-02", "12345678.90", "7"],
        ]
    ]


def test_publish_round_trips_special_characters(spark, reports):
    rng = random.Random(3)
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "\ufeff",
        "é",
        "0",
        "\u2028",
    ]
    alphabet += ["\uffff", '\uffff"', '\0"']
    texts = [text for text in messy.EDGE_CASE_STRINGS if text is not None] + [
        "text",
        "null",
        "x" * 5000,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 5))) for _ in range(500)]
    rows = sorted([text, text] for text in texts)
    reports.publish(TITLE, make_df(spark, rows, "text STRING, copy STRING"))
    expected = [["text", "copy"], *rows]
    assert list(read_part_files(reports)) == [expected]
    assert tuples(reports.read_lines({TITLE: 2}).drop("report")) == list(
        enumerate(expected)
    )


def test_multi_file_report_preserves_row_order(spark, reports, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reports.publish(
        TITLE, spark.range(3000).select((F.col("id") * 7919 % 3000).alias("n"), "id")
    )
    parts = list(read_part_files(reports))
    assert len(parts) == 8 and all(part[0] == ["n", "id"] for part in parts)
    assert [int(line[0]) for part in parts for line in part[1:]] == list(range(3000))
    numbered_df = reports.read_lines({TITLE: 2}).select("row_no", F.col("cells")[0])
    assert tuples(numbered_df) == [(0, "n"), *((n + 1, str(n)) for n in range(3000))]


def test_republishing_shorter_report_removes_stale_rows(spark, reports):
    df = make_df(spark, [("a", 3), ("b", 1), ("c", 2)], "id STRING, place BIGINT")
    reports.publish(TITLE, df)
    reports.publish(TITLE, df.filter("id != 'c'"), order_by=["place"])
    assert list(read_part_files(reports)) == [[["id", "place"], ["b", "1"], ["a", "3"]]]
    assert reports.publish(TITLE, df.filter("id = 'z'")) == 0
    assert list(read_part_files(reports)) == [[["id", "place"]]]


def test_failed_publish_preserves_previous_report(spark, reports):
    reports.publish(TITLE, make_df(spark, [("a", 1.0)], "id STRING, money DOUBLE"))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        reports.publish(
            TITLE, make_df(spark, [("b", 1.0), ("c", 1e99)], "id STRING, money DOUBLE")
        )
    assert list(read_part_files(reports)) == [[["id", "money"], ["a", "1.00"]]]


def test_events_round_trip_through_json(spark, messy_dir):
    events = inputs.shop_events(spark, messy_dir).drop("arrived_at")
    parsed_df = parse_feed(events.select(F.to_json(F.struct("*")).alias("payload")))
    assert parsed_df.select(*events.columns).collect() == events.collect()


def test_string_fields_accept_only_json_strings_and_integers(spark):
    values = ['"123.450"', "123", "123.450", "true", '{"a": 1}', '["a"]', "null"]
    lines = make_df(
        spark, [(f'{{"user_pseudo_id": {v}}}',) for v in values], "payload STRING"
    )
    user_ids = [row.user_pseudo_id for row in parse_feed(lines).collect()]
    assert user_ids == ["123.450", "123", *[None] * 5]


def test_ingest_feed_deduplicates_lines_and_quarantines_invalid_payloads(
    spark, tmp_path
):
    valid = json.dumps(
        {"event_date": "20210203", "event_timestamp": 1, "event_name": "login"}
    )
    # Synthetic payloads; the last two are intentionally invalid.
    payloads = [
        valid,
        '{"event_name": "x", ' + valid[1:],
        valid[:-9],
        valid.replace("1,", '"1",'),
    ]
    rows = [(n, "feed.jsonl", LOADED_AT, payload) for n, payload in enumerate(payloads)]
    tables = FeedTables(spark, str(tmp_path))
    for batch in (rows[1:3], rows):
        ingest_feed(make_df(spark, batch, schemas.EVENT_FEED_SCHEMA), tables)
    assert_rows(
        tables.landing.read().select("line_id", "event_name"),
        [(0, "login"), (1, "login")],
    )
    assert tuples(tables.quarantine.read().drop("event_date")) == [
        (*rows[2], "malformed"),
        (*rows[3], "bad_timestamp"),
    ]


def test_keyed_table_upsert_keeps_latest_value_per_key(spark, tmp_path):
    schema = "key STRING, value BIGINT"
    table = KeyedTable(VersionedTable(spark, str(tmp_path), schema), ("key",))
    rng, expected = random.Random(5), {}
    for version in range(18):
        changes = {
            key: rng.choice([None, version]) for key in rng.sample([None, *"abcde"], 2)
        }
        expected.update(changes)
        for _ in range(rng.choice([1, 2])):
            table.upsert(make_df(spark, changes.items(), schema), version)
        assert_rows(table.read(), expected.items())
    scanned_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert scanned_dirs == {"span-16-1", "span-1-1", "span-1-2"}


@pytest.mark.parametrize("keys", [("id",), ()])
def test_storage_overhead_is_bounded_after_fifty_batches(spark, tmp_path, keys):
    table = KeyedTable(VersionedTable(spark, str(tmp_path), "id BIGINT"), keys)
    for version in range(50):
        table.upsert(
            spark.range(10 * version, 10 * version + 12, numPartitions=1), version
        )
    current_df = table.read()
    assert current_df.count() == (502 if keys else 600)
    assert spark.read.parquet(f"{tmp_path}/*").count() < 1.5 * current_df.count()
    assert len({Path(path).parent for path in current_df.inputFiles()}) == 5


def test_uncommitted_version_is_not_read_and_blocks_next_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    table.write(spark.range(2), 0)
    with pytest.raises(Exception, match="lost"):
        table.write(spark.range(2).filter(F.raise_error("lost").cast("boolean")), 1)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="no version 1"):
        table.write(spark.range(3), 2)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_connected_components_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    edges = spark.range(40).selectExpr("id * 7 % 41 AS src", "(id + 1) * 7 % 41 AS dst")
    assert connected_components(edges).filter("root = 0").count() == 40
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_remove_owned_dir_rejects_unowned_dir(spark, tmp_path):
    with pytest.raises(PermissionError):
        files.remove_owned_dir(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_create_temp_dir_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_dir(spark, str(tmp_path))


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_key = "spark.sql.shuffle.partitions"
    with default_settings(spark, {unset_key: "5", user_key: "5"}):
        assert (spark.conf.get(unset_key), spark.conf.get(user_key)) == ("5", "8")
    assert spark.conf.get(unset_key, None) is None


def test_default_settings_persist_until_all_overlapping_contexts_exit(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with default_settings(spark, {key: "5"}):
            stack.enter_context(default_settings(spark, {key: "5"}))
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
