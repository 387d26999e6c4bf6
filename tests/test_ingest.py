"""Tests for daily ingestion: reruns, backfills, reloads, failures and repairs."""

import shutil
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    make_event,
    get_executed_plan,
    make_df,
    param,
    tuples,
    write_tables,
)
from tillwork import inputs, schemas
from tillwork.functions.days import DayRange
from tillwork.marts.catalog import DAILY
from tillwork.marts.kpis import daily_metrics
from tillwork.operators import queries as row_queries
from tillwork.operators.events import flatten_events, stage_events
from tillwork.plans import maintenance, queries
from tillwork.plans.ingest import ingest, ingest_previous_day
from tillwork.plans.warehouse import Warehouse
from tillwork.sources import files
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.tables import filter_by_date_range, read_table

DAYS = DayRange("20210101", "20210103")
EVENTS = [make_event(day, n, "purchase", "A", 1, 10) for day in DAYS for n in (1, 2, 2)]
LATE_EVENTS = [make_event(day, 9, "purchase", "B", 1, 5) for day in DAYS]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(warehouse):
    return warehouse.landing


@pytest.fixture
def source(spark):
    return make_df(spark, EVENTS)


def get_statuses(loads):
    return [load.status for load in loads]


def get_daily_row_counts(landing):
    return [
        row_count
        for _, row_count in tuples(landing.read().groupBy("event_date").count())
    ]


def list_partition_files(table, day="*"):
    return set(Path(table.path).glob(f"event_date={day}/*.parquet"))


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_initial_load_stores_all_events_flattened_with_ingestion_timestamp(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    started_at = datetime.now(timezone.utc)
    stored_df = queries.flatten_events(spark, data_dir)
    assert_matches_sql(stored_df.drop("ingested_at"), data_dir, "${flat_events}")
    assert stored_df.dtypes == inputs.raw_events(spark, data_dir).dtypes
    assert (
        stored_df.filter(F.col("ingested_at") >= started_at).count()
        == stored_df.count()
    )


def test_rows_in_one_load_share_ingestion_timestamp(spark, messy_dir):
    started_at = datetime.now(timezone.utc)
    result = row_queries.stamp_ingestion(spark, messy_dir)
    ((ingested_at, row_count),) = tuples(result.groupBy("ingested_at").count())
    assert started_at <= ingested_at <= datetime.now(timezone.utc)
    assert row_count == inputs.shop_events(spark, messy_dir).count()


def test_duplicate_session_parameter_lookup_fails(spark, tmp_path):
    invalid_event = make_event(
        "20210101", 1, "login", "A", 1, params=[param("ga_session_id", 2)]
    )
    with pytest.raises(Exception, match="repeated session parameter"):
        row_queries.event_param(
            spark, write_tables(tmp_path, shop_events=[invalid_event])
        ).collect()


def test_scan_day_does_not_read_other_partitions(spark, source, tmp_path):
    source.write.partitionBy("event_date").parquet(f"{tmp_path}/shop_events.parquet")
    # Simulate a corrupt file in a partition that should not be read.
    (tmp_path / "shop_events.parquet/event_date=20210103/part-9").write_text(
        "no rows here"
    )
    assert len(row_queries.scan_day(spark, str(tmp_path), "20210102").collect()) == 3


def test_rerun_writes_nothing(source, landing):
    assert get_statuses(ingest(source, landing, DAYS)) == ["ingested"] * 3
    files_before = list_partition_files(landing)
    assert get_statuses(ingest(source, landing, DAYS)) == ["skipped"] * 3
    assert list_partition_files(landing) == files_before


def test_missing_day_is_backfilled_and_logged(source, landing, caplog):
    for run_date in (date(2021, 1, 2), date(2021, 1, 4)):
        assert ingest_previous_day(source, landing, run_date).rows_added == 3
    with caplog.at_level("INFO", "tillwork"):
        loads = ingest(source, landing, DayRange("20210101", "20210104"))
    assert get_statuses(loads) == ["skipped", "ingested", "skipped", "empty"]
    assert get_daily_row_counts(landing) == [3, 3, 3]
    assert "1 days ingested, 0 replaced, 2 skipped, 1 empty" in caplog.text


def test_reversed_date_range_loads_nothing(source, landing):
    assert (
        ingest(source, landing, DayRange("20210103", "20210101"), reload_days=2) == []
    )
    assert landing.read().count() == 0


@pytest.mark.parametrize(
    "bound", ["20201301", "20210229", "2021011", "2021-01-01", "20210101\n", ""]
)
def test_malformed_date_bound_is_rejected(bound):
    with pytest.raises(ValueError):
        DayRange("20210101", bound)


def test_late_events_are_ingested_only_for_reloaded_days(spark, source, landing):
    ingest(source, landing, DAYS)
    first_day_files = list_partition_files(landing, "20210101")
    updated_source = make_df(spark, EVENTS + LATE_EVENTS).filter(
        "event_date != '20210103'"
    )
    loads = ingest(updated_source, landing, DAYS, reload_days=2)
    assert get_statuses(loads) == ["skipped", "replaced", "skipped"]
    assert get_daily_row_counts(landing) == [3, 4, 3]
    assert list_partition_files(landing, "20210101") == first_day_files


def test_load_fails_on_unreadable_landing_table(source, landing, settings):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    partition_dir = Path(landing.path, "event_date=20210101")
    partition_dir.mkdir(parents=True)
    # Simulate a corrupt Parquet file.
    (partition_dir / "part-0.parquet").write_text("not parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest(source, landing, DAYS)
    assert list_partition_files(landing) == {partition_dir / "part-0.parquet"}


def test_unpartitioned_table_is_not_treated_as_empty(source, landing):
    flatten_events(source).write.parquet(landing.path)
    with pytest.raises(ValueError, match="not a table stored by day"):
        ingest(source, landing, DAYS)


@pytest.mark.parametrize("key", ["ga_session_id", "session_engaged"])
def test_failed_write_commits_no_partitions(spark, source, tmp_path, key):
    landing = Warehouse(spark, str(tmp_path), sharded_source=True).landing
    invalid_event = make_event(
        "20210103", 7, "scroll", "A", params=[param(key, 1), None, param(key, 1)]
    )
    make_df(spark, [*EVENTS, invalid_event]).write.partitionBy("event_date").parquet(
        f"{tmp_path}/source"
    )
    with pytest.raises(Exception, match="repeated session parameter"):
        ingest(
            read_table(spark, f"{tmp_path}/source", schemas.EVENT_SCHEMA), landing, DAYS
        )
    assert get_daily_row_counts(landing) == []
    assert get_statuses(ingest(source, landing, DAYS)) == ["ingested"] * 3


def test_orphaned_staging_files_are_never_committed(spark, source, landing):
    ingest(source, landing, DayRange("20210101", "20210101"))
    partition_dir = Path(landing.path, "event_date=20210101")
    for staging_dir in ("_temporary/0/task_1_0001_m_000000", ".spark-staging-killed"):
        shutil.copytree(
            partition_dir, Path(landing.path, staging_dir, "event_date=20210102")
        )
    assert get_daily_row_counts(landing) == [3]
    landing.append(flatten_events(make_df(spark, LATE_EVENTS[:1])))
    assert get_daily_row_counts(landing) == [4]
    ingest(source, landing, DAYS)
    assert get_daily_row_counts(landing) == [4, 3, 3]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_date_range_scan_prunes_partitions(spark, source, tmp_path, file_format):
    source.write.partitionBy("event_date").save(f"{tmp_path}/source", file_format)
    stored_df = read_table(
        spark, f"{tmp_path}/source", schemas.EVENT_SCHEMA, file_format
    )
    filtered_df = filter_by_date_range(stored_df, DayRange("20210102", "20210109"))
    assert "PartitionFilters: [isnotnull(event_date" in get_executed_plan(filtered_df)
    assert filtered_df.count() == 6


def test_partitioned_table_preserves_nested_columns_and_reads_only_requested_days(
    spark, source, tmp_path
):
    table = DatePartitionedTable(
        spark, str(tmp_path / "shards"), schemas.SHOP_EVENTS_SCHEMA
    )
    table.write_days(source)
    day_df = table.read({"20210102", "20210120"})
    assert all("event_date=20210102" in path for path in day_df.inputFiles())
    assert sorted(day_df.collect()) == sorted(
        source.filter("event_date = '20210102'").collect()
    )


def test_merge_adds_only_missing_rows_and_is_idempotent(spark, landing):
    landing.write_days(flatten_events(make_df(spark, EVENTS[:2]), LOADED_AT))
    source = make_df(spark, EVENTS + LATE_EVENTS)
    inserted_df = maintenance.merge_late_events(source, landing)
    assert [row[:2] for row in tuples(inserted_df)] == [
        ("20210101", 2),
        ("20210101", 9),
    ]
    assert landing.read().filter(F.col("ingested_at") == LOADED_AT).count() == 2
    assert maintenance.merge_late_events(source, landing).count() == 0
    assert get_daily_row_counts(landing) == [4]


def test_repair_rewrites_only_partitions_with_duplicate_loads(spark, source, landing):
    landing.write_days(flatten_events(source, LOADED_AT))
    second_load = make_df(spark, EVENTS[:3] + LATE_EVENTS[:1])
    landing.append(flatten_events(second_load, LOADED_AT + timedelta(hours=1)))
    unaffected_files = list_partition_files(landing, "2021010[23]")
    repairs = maintenance.repair_double_loads(landing)
    assert tuples(repairs)[0] == ("20210101", 2, 7, 30.0)
    assert get_daily_row_counts(landing) == [4, 3, 3]
    assert list_partition_files(landing, "2021010[23]") == unaffected_files
    files_after_repair = list_partition_files(landing)
    maintenance.repair_double_loads(landing)
    assert list_partition_files(landing) == files_after_repair


def test_repair_does_not_treat_merged_events_as_reload(spark, source, landing):
    landing.write_days(flatten_events(source, LOADED_AT))
    maintenance.merge_late_events(make_df(spark, EVENTS + LATE_EVENTS[:1]), landing)
    with pytest.raises(ValueError, match="not the largest on 20210101"):
        maintenance.repair_double_loads(landing)
    assert get_daily_row_counts(landing) == [4, 3, 3]
    maintenance.repair_double_loads(landing, force=True)
    assert get_daily_row_counts(landing) == [1, 3, 3]


@pytest.fixture
def untidy(spark, landing):
    """Return a table whose three date partitions have files of 2+2+2+1, 4+1 and 9 identical rows."""
    for row_counts in ((2, 4, 9), (2, 1, 0), (2, 0, 0), (1, 0, 0)):
        rows = [
            make_event(day, 1, None, "A")
            for day, row_count in zip(DAYS, row_counts)
            for _ in range(row_count)
        ]
        landing.append(flatten_events(make_df(spark, rows), LOADED_AT))
    return landing


def test_compaction_minimizes_file_count_and_skips_compact_partitions(untidy):
    rows = tuples(untidy.read())
    unaffected_files = list_partition_files(untidy, "20210102")
    assert maintenance.compact(untidy, rows_per_file=4) == {"20210101", "20210103"}
    row_counts = [
        sorted(pq.read_metadata(f).num_rows for f in list_partition_files(untidy, d))
        for d in DAYS
    ]
    assert row_counts == [[3, 4], [1, 4], [1, 4, 4]]
    assert (
        tuples(untidy.read()) == rows
        and list_partition_files(untidy, "20210102") == unaffected_files
    )
    assert set(Path(untidy.path).rglob("*.parquet")) == list_partition_files(untidy)
    assert maintenance.compact(untidy, rows_per_file=4) == set()


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    source, untidy, monkeypatch
):
    def fail_during_swap(table, *_):
        shutil.rmtree(Path(table.path, "event_date=20210101"))
        raise OSError("killed")

    rows = tuples(untidy.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(DatePartitionedTable, "_save", fail_during_swap)
        maintenance.compact(untidy)
    monkeypatch.setattr(files, "_own_folders", set())
    assert tuples(untidy.read()) == rows
    with pytest.raises(PermissionError, match="half compacted"):
        untidy.append(flatten_events(source))

    maintenance.compact(untidy)
    assert tuples(untidy.read()) == rows and len(list_partition_files(untidy)) == 3
    untidy.append(flatten_events(source))
    assert get_daily_row_counts(untidy) == [10, 8, 12]


def test_buyer_upsert_writes_only_changed_rows(spark, source, warehouse):
    buyers = warehouse.buyers
    maintenance.upsert_first_purchases(make_df(spark, EVENTS + LATE_EVENTS), buyers)
    backfill = make_df(spark, [*EVENTS, make_event("20201201", 1, "purchase", "B")])
    updated_row = ("B", date(2020, 12, 1), date(2021, 1, 3))
    version = maintenance.upsert_first_purchases(backfill, buyers)
    assert tuples(buyers.versions.read(version)) == [updated_row]
    assert (
        buyers.versions.read(
            maintenance.upsert_first_purchases(backfill, buyers)
        ).count()
        == 0
    )
    assert tuples(buyers.read()) == [
        ("A", date(2021, 1, 1), date(2021, 1, 3)),
        updated_row,
    ]


def test_restated_mart_matches_full_rebuild(spark, source, warehouse):
    warehouse.write_mart(DAILY, daily_metrics(stage_events(flatten_events(source))))
    corrected_df = flatten_events(
        make_df(spark, [make_event("20201201", 1, "purchase", "A"), *EVENTS[:6]])
    )
    changes = maintenance.restate_daily_metrics(corrected_df, warehouse)
    assert tuples(changes.select("event_date", "outcome")) == [
        (date(2020, 12, 1), "inserted"),
        (date(2021, 1, 1), "updated"),
        (date(2021, 1, 3), "deleted"),
    ]
    assert tuples(warehouse.read_mart(DAILY)) == tuples(
        daily_metrics(stage_events(corrected_df))
    )
    assert maintenance.restate_daily_metrics(corrected_df, warehouse).count() == 0
