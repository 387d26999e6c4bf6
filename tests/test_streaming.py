"""Tests for streaming jobs with out-of-order input, restarts and retried batches."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import messy
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_event,
    make_df,
    shuffled,
    tuples,
    write_tables,
)
from tillwork import cli, inputs, schemas
from tillwork.functions.days import DAY, HOUR, DayRange
from tillwork.plans.ingest import ingest
from tillwork.plans.warehouse import Warehouse
from tillwork.sources.versioned import VersionedTable
from tillwork.streaming.behaviour import CheckoutOutcomesJob, SessionAggregationJob
from tillwork.streaming.loading import (
    DailyCloseJob,
    PurchaseDeduplicationJob,
    FeedWindowMetricsJob,
    EventIngestionJob,
)
from tillwork.streaming.metrics import DailyMetricsJob, TopProductsJob
from tillwork.streaming.replay import replay


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def write_inbox_file(inbox, rows, schema=schemas.SHOP_EVENTS_SCHEMA):
    file_index = len(list(Path(inbox).iterdir()))
    pq.write_table(make_arrow_table(rows, schema), f"{inbox}/{file_index}.parquet")


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (DailyMetricsJob, "raw_events", "${stream_daily_metrics}"),
        (TopProductsJob, "shop_events", "${stream_top_products}"),
        (SessionAggregationJob, "shop_events", "${stream_sessions}"),
        (CheckoutOutcomesJob, "shop_events", "${stream_checkout_outcomes}"),
        (PurchaseDeduplicationJob, "shop_events", "${stream_dedup_purchases}"),
        (FeedWindowMetricsJob, "event_feed", "${stream_feed_windows}"),
    ],
)
def test_output_matches_sql_after_out_of_order_input_and_crash_before_commit(
    spark, tmp_path, inbox, monkeypatch, job, table, sql
):
    rows = messy.tables(seed=11)[table]
    random.Random(1).shuffle(rows)
    job = job(spark, str(tmp_path / "job"))
    original_write = VersionedTable.write

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("crashed before the batch was committed")

    write_inbox_file(inbox, rows[0::3], job.input_schema)
    job.run(inbox)
    write_inbox_file(inbox, rows[1::3], job.input_schema)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before"
    ):
        patch.setattr(VersionedTable, "write", write_and_crash)
        job.run(inbox)
    write_inbox_file(inbox, rows[2::3], job.input_schema)
    job.run(inbox)
    assert_matches_sql(job.read(), write_tables(tmp_path, **{table: rows}), sql)


@pytest.mark.parametrize("job", [EventIngestionJob, DailyCloseJob])
def test_rows_are_appended_exactly_once_across_batches_and_restarts(
    spark, tmp_path, inbox, job
):
    job = job(spark, str(tmp_path / "job"), files_per_batch=1)
    rows = [
        make_event("20210101", 1, "login", "A"),
        make_event("20210131", 2, "login", "A"),
    ]
    for batch in (rows, rows):
        write_inbox_file(inbox, batch)
    for expected in (4, 4):
        job.run(inbox)
        assert job.read().count() == expected
    write_inbox_file(inbox, rows[:1])
    job.run(inbox)
    assert tuples(job.read().groupBy("event_date").count()) == [
        ("20210101", 3),
        ("20210131", 2),
    ]


def test_late_arriving_purchase_corrects_new_customer_counts(spark, tmp_path, inbox):
    job = DailyMetricsJob(spark, str(tmp_path / "job"))
    for day in ("20210105", "20210103", "20210104"):
        write_inbox_file(inbox, [(day, 1, "purchase", "A")], schemas.RAW_EVENTS_SCHEMA)
        job.run(inbox)
    assert tuples(job.read().select("event_date", "new_customers")) == [
        (date(2021, 1, 3), 1),
        (date(2021, 1, 4), 0),
        (date(2021, 1, 5), 0),
    ]


def test_pending_checkout_completes_across_midnight_and_restarts(
    spark, tmp_path, inbox
):
    job = CheckoutOutcomesJob(spark, str(tmp_path / "job"))
    checkout_ts = 18_700 * DAY - 1
    steps = [
        ("begin_checkout", checkout_ts, None),
        ("purchase", checkout_ts + HOUR + 1, None),
        ("purchase", checkout_ts + HOUR, checkout_ts + HOUR),
        ("purchase", checkout_ts, checkout_ts),
    ]
    for event_name, event_ts, match_ts in steps:
        write_inbox_file(inbox, [make_event("20210101", event_ts, event_name, "A")])
        job.run(inbox)
        assert tuples(job.read()) == [
            ("A", checkout_ts, match_ts, "completed" if match_ts else "abandoned")
        ]


@pytest.mark.parametrize(
    "shard_by", [[], ["event_date"]], ids=["one file", "equally named shards"]
)
def test_replay_restarts_job_partway_through_input(
    spark, tmp_path, messy_dir, monkeypatch, shard_by
):
    table_path = f"{tmp_path}/table"
    row_counts = []
    original_run = EventIngestionJob.run
    source = inputs.shop_events(spark, messy_dir)
    source.coalesce(1).write.partitionBy(shard_by).parquet(table_path)

    def run_and_count(job, inbox):
        original_run(job, inbox)
        row_counts.append(job.read().count())

    monkeypatch.setattr(EventIngestionJob, "run", run_and_count)
    ingested_df = replay(EventIngestionJob(spark, f"{tmp_path}/job"), table_path)
    assert 0 < row_counts[0] < row_counts[1] == source.count()
    assert_matches_sql(ingested_df.drop("ingested_at"), messy_dir, "${flat_events}")
    assert len(list(tmp_path.glob("job/checkpoints/*/commits/[0-9]*"))) >= 3


def test_replay_splits_input_without_buffering_rows(
    spark, tmp_path, inbox, monkeypatch
):
    write_inbox_file(
        inbox, [make_event("20210101", ts, "login", "A") for ts in range(30)]
    )
    row_counts = []

    def count_rows(job, input_path):
        df = spark.read.parquet(input_path)
        assert all(name.endswith(".zstd.parquet") for name in df.inputFiles())
        row_counts.append(df.count())

    monkeypatch.setattr(DailyCloseJob, "run", count_rows)
    with shuffled(spark) as metrics:
        replay(DailyCloseJob(spark, f"{tmp_path}/job"), inbox)
    assert row_counts == [10, 30]
    assert metrics["memory"] == 0


def test_replay_sizes_state_partitions_by_row_count_not_file_count(
    spark, tmp_path, inbox, monkeypatch
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(
        "tillwork.streaming.replay._ROWS_PER_PARTITION", 10, raising=False
    )
    num_partitions = spark.sparkContext.defaultParallelism + 2
    session_ids = range(5 * num_partitions - 1)
    write_inbox_file(
        inbox,
        [
            make_event("20210101", ts, "view_item", "A", n)
            for n in session_ids
            for ts in (1, 2)
        ],
    )
    sessions = replay(SessionAggregationJob(session, f"{tmp_path}/job"), inbox)
    assert tuples(sessions) == [("A", n, 1, 2, 2, 1, 0.0) for n in session_ids]
    assert (
        len(list(tmp_path.glob("job/checkpoints/sessions/state/0/[0-9]*")))
        == num_partitions
    )


def test_backfill_reads_date_partitioned_table_in_place_in_multiple_batches(
    spark, tmp_path, messy_dir
):
    table_path = f"{tmp_path}/shards"
    source = inputs.shop_events(spark, messy_dir).repartition(4, "event_date")
    source.write.partitionBy("event_date").parquet(table_path)
    job = PurchaseDeduplicationJob(spark, f"{tmp_path}/job", files_per_batch=7)
    job.run(table_path)
    assert_matches_sql(job.read(), messy_dir, "${stream_dedup_purchases}")
    checkpoint = Path(job.root, "checkpoints", "purchases")
    assert len(list(checkpoint.glob("commits/[0-9]*"))) >= 5
    assert table_path in (checkpoint / "sources/0/0").read_text()
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets/0").read_text()


def test_batch_jobs_read_streaming_table_via_metadata_log_and_cannot_modify_it(
    spark, tmp_path, inbox
):
    rows = [make_event(day, 1, "login", "A") for day in ("20210101", "20210102")]
    job = EventIngestionJob(spark, f"{tmp_path}/job")
    landing = Warehouse(spark, job.root).landing
    write_inbox_file(inbox, rows)
    job.run(inbox)
    (committed_file,) = Path(landing.path).glob("event_date=20210101/*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-uncommitted.parquet"))
    assert (landing.read().count(), landing.read({"20210101"}).count()) == (2, 1)

    with pytest.raises(PermissionError, match="belongs to a stream"):
        ingest(
            make_df(spark, rows),
            landing,
            DayRange("20210101", "20210102"),
            reload_days=2,
        )
    write_inbox_file(inbox, rows)
    job.run(inbox)
    assert job.read().count() == 4

    cli.main(["compact", "--root", job.root, "--into", f"{tmp_path}/tidy"])
    compacted = Warehouse(spark, f"{tmp_path}/tidy").landing
    assert (
        tuples(compacted.read()) == tuples(job.read())
        and compacted.file_counts().total() == 2
    )


def test_stream_rejects_table_written_by_batch_jobs(spark, tmp_path, inbox):
    landing = Warehouse(spark, f"{tmp_path}/job").landing
    ingest(make_df(spark, [make_event("20210101", 1, "login", "A")]), landing)
    with pytest.raises(PermissionError, match="rows of batch jobs"):
        EventIngestionJob(spark, f"{tmp_path}/job").run(inbox)
    assert landing.read().count() == 1


def test_cli_runs_streaming_job(spark, tmp_path, inbox):
    write_inbox_file(inbox, [make_event("20210101", 5, "add_to_cart", "A", 1)])
    cli.main(["stream", "sessions", "--inbox", inbox, "--root", f"{tmp_path}/job"])
    assert tuples(SessionAggregationJob(spark, f"{tmp_path}/job").read()) == [
        ("A", 1, 5, 5, 1, 2, 0.0)
    ]
