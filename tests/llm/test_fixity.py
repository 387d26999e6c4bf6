"""Tests for WARC archive round trips and fixity audits of deliberately corrupted replicas."""

import gzip
import re
import shutil
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import prose
from tests.support import make_df, tuples
from tillwork.llm import fixity
from tillwork.llm.fixity import diff_replicas, read_tree, root_digest, write_tree
from tillwork.llm.warc import read_records, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_DATE = "2024-01-01T00:00:00Z"
HTML_WITH_WARC_HEADER = (
    "<pre>\r\n\r\nWARC/1.1\r\nContent-Length: 999999\r\n\r\n and WARC/1.0 too</pre>"
)


def record(number, payload):
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:test:{number}>\r\nContent-Length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_warc_records(data):
    """Yield each record's offset, raw bytes and payload, splitting on Content-Length only."""
    offset = 0
    while offset < len(data):
        body_start = data.index(b"\r\n\r\n", offset) + 4
        end = body_start + int(
            re.search(rb"Content-Length: (\d+)", data[offset:body_start])[1]
        )
        yield offset, data[offset : end + 4], data[body_start:end]
        offset = end + 4


def build_merkle_tree(spark, archive_dir):
    return write_tree(read_records(spark, str(archive_dir)), f"{archive_dir}_tree")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("original")
    for name in "abcd":
        payloads = [b"\xff\0" + prose(f"{name}{n}", 400).encode() for n in range(100)]
        payloads[5] = HTML_WITH_WARC_HEADER.encode()
        (archive_dir / f"{name}.warc").write_bytes(
            b"".join(map(record, range(100), payloads))
        )
    build_merkle_tree(spark, archive_dir)
    return archive_dir


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_round_trip_with_correct_offsets(spark, tmp_path, compression):
    rows = [(n, f"http://a.test/{n}", f"<p>é {prose(n)}</p>") for n in range(20)]
    rows += [
        rows[0],
        (20, "http://a.test/\r\n%s", HTML_WITH_WARC_HEADER),
        (21, "", prose(0, 200_000)),
    ]
    rows += [(None, None, None)]
    pages = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"archive": F.lit("x"), "value": F.lit("y")}
    )
    write_archives(pages, f"{tmp_path}/warc", 3, WARC_DATE, compression)

    expected, payloads = [], []
    for file in tmp_path.glob("warc/*/part-*"):
        data = (
            gzip.decompress(file.read_bytes())
            if compression == "gzip"
            else file.read_bytes()
        )
        for offset, content, payload in parse_warc_records(data):
            expected.append(
                (file.parent.name.partition("=")[2], offset, len(content), content)
            )
            payloads.append(payload.decode())
    assert sorted(payloads) == sorted(html or "" for *_, html in rows)
    records = read_records(spark, f"{tmp_path}/warc")
    assert tuples(records.select("archive", "offset", "length", "content")) == sorted(
        expected
    )


def test_intact_replica_has_same_root_across_partitionings(
    spark, original, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "50000"})
    replica_tree = build_merkle_tree(
        spark, shutil.copytree(original, tmp_path / "copy")
    )
    manifest = read_tree(spark, f"{original}_tree")
    assert root_digest(replica_tree) == root_digest(manifest)
    assert diff_replicas(manifest, replica_tree).collect() == []


def test_locates_altered_missing_and_unexpected_records(spark, original, tmp_path):
    replica = shutil.copytree(
        original, tmp_path / "copy", ignore=shutil.ignore_patterns("d.warc")
    )
    data = {
        name: bytearray((original / f"{name}.warc").read_bytes()) for name in "abcd"
    }
    offsets = {
        name: [offset for offset, *_ in parse_warc_records(data[name])] for name in data
    }
    data["a"][offsets["a"][70] + 500] ^= 1
    data["a"][data["a"].index(b"Length: ", offsets["a"][20]) + 8] = ord("9")
    (replica / "a.warc").write_bytes(data["a"])
    (replica / "b.warc").write_bytes(data["b"][: offsets["b"][98] + 100])
    (replica / "c.warc").write_bytes(data["c"] + record(100, b"stray"))

    diff = diff_replicas(
        read_tree(spark, f"{original}_tree"), build_merkle_tree(spark, replica)
    )
    assert tuples(diff.select("archive", "offset", "record_id", "problem")) == [
        ("a.warc", offsets["a"][20], "<urn:test:20>", "altered"),
        ("a.warc", offsets["a"][70], "<urn:test:70>", "altered"),
        ("b.warc", offsets["b"][98], "<urn:test:98>", "altered"),
        ("b.warc", offsets["b"][99], "<urn:test:99>", "missing"),
        ("c.warc", len(data["c"]), "<urn:test:100>", "unexpected"),
        *(
            ("d.warc", pos, f"<urn:test:{n}>", "missing")
            for n, pos in enumerate(offsets["d"])
        ),
    ]


def test_distinguishes_altered_records_from_moved_records(spark, tmp_path):
    a, b, c, d, e = (record(n, prose(n).encode()) for n in range(5))
    shorter = b[:100] + b[107:]
    longer = d[:100] + b"debris" + d[100:]
    replicas = {"whole": [a, b, c, c, d, e, a], "torn": [a, shorter, c, c, longer, a]}
    for name, records in replicas.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(b"".join(records))
    old_offsets, new_offsets = (
        [0, *accumulate(map(len, records))] for records in replicas.values()
    )

    diff = diff_replicas(
        build_merkle_tree(spark, tmp_path / "whole"),
        build_merkle_tree(spark, tmp_path / "torn"),
    )
    assert tuples(diff.select("offset", "found_offset", "problem")) == [
        (old_offsets[1], new_offsets[1], "altered"),
        (old_offsets[2], new_offsets[2], "moved"),
        (old_offsets[3], new_offsets[3], "moved"),
        (old_offsets[4], new_offsets[4], "altered"),
        (old_offsets[5], None, "missing"),
        (old_offsets[6], new_offsets[5], "moved"),
    ]


def test_only_mismatching_branches_are_compared(spark, original, tmp_path, monkeypatch):
    real_mismatches = fixity._mismatches
    node_counts = []

    def spy_mismatches(nodes, depth):
        node_counts.append(nodes.count())
        return real_mismatches(nodes, depth)

    monkeypatch.setattr(fixity, "_mismatches", spy_mismatches)
    replica = shutil.copytree(original, tmp_path / "copy")
    (replica / "a.warc").write_bytes(b"X" + (original / "a.warc").read_bytes()[1:])
    diff = diff_replicas(
        read_tree(spark, f"{original}_tree"), build_merkle_tree(spark, replica)
    )
    assert tuples(diff.select("archive", "offset", "problem")) == [
        ("a.warc", 0, "altered")
    ]
    assert sum(node_counts) < 80


def test_truncated_gzip_file_reports_missing_records(spark, original, tmp_path):
    records = parse_warc_records((original / "a.warc").read_bytes())
    members = [gzip.compress(content) for _, content, _ in records]
    for name, data in (
        ("whole", b"".join(members)),
        ("cut", b"".join(members[:91])[:-200]),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc.gz").write_bytes(data)
    diff = diff_replicas(
        build_merkle_tree(spark, tmp_path / "whole"),
        build_merkle_tree(spark, tmp_path / "cut"),
    )
    expected = [(f"<urn:test:{n}>", "missing") for n in range(90, 100)]
    assert tuples(diff.select("record_id", "problem")) == expected


def test_empty_replica_reports_all_records_missing(spark, original, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/empty", 2, WARC_DATE)
    empty_tree = build_merkle_tree(spark, tmp_path / "empty")
    assert diff_replicas(empty_tree, empty_tree).collect() == []
    diff = diff_replicas(read_tree(spark, f"{original}_tree"), empty_tree)
    assert tuples(diff.groupBy("problem").count()) == [("missing", 400)]
