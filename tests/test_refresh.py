"""End-to-end tests for the daily pipeline, including the CLI and failure handling."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.support import assert_rows, make_event, make_df, item, tuples, write_tables
from tillwork import cli
from tillwork.functions.days import DayRange
from tillwork.marts.catalog import DAILY, PRODUCTS, WEEKLY
from tillwork.plans import refresh
from tillwork.plans.ingest import ingest
from tillwork.plans.warehouse import Warehouse
from tillwork.quality.gate import QualityError, check_mart, enforce_checks

LATER_SALE = make_event("20210120", 30, "purchase", "E", 1, 8, items=[item("sku5", 8)])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def read_report_bytes(warehouse):
    return [
        path.read_bytes()
        for path in sorted(Path(warehouse.reports.path).glob("*/*.csv"))
    ]


def assert_golden_reports(warehouse, weekly=golden.WEEKLY):
    for mart, expected in (
        (DAILY, golden.DAILY),
        (WEEKLY, weekly),
        (PRODUCTS, golden.PRODUCTS),
    ):
        assert_rows(warehouse.reports.read(mart.title, mart.schema), expected)


def test_refresh_is_idempotent(spark, warehouse):
    source_df = make_df(spark, golden.EVENTS)
    row_counts = refresh.refresh(source_df, warehouse)
    assert row_counts == {"Daily Metrics": 4, "Weekly Metrics": 4, "Top Products": 4}
    assert_golden_reports(warehouse)
    assert spark.sql("SELECT count(order_key) FROM stg_events").first()[0] == 18
    state_before = tuples(warehouse.landing.read()), read_report_bytes(warehouse)
    refresh.refresh(source_df, warehouse)
    assert (
        tuples(warehouse.landing.read()),
        read_report_bytes(warehouse),
    ) == state_before


def test_refresh_cleans_up_intermediate_tables(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    refresh.refresh(make_df(spark, golden.EVENTS), warehouse)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_failed_mart_build_preserves_reports_until_retry(spark, warehouse):
    refresh.refresh(make_df(spark, golden.EVENTS), warehouse)
    reports_before = read_report_bytes(warehouse)
    source_df = make_df(spark, [*golden.EVENTS, LATER_SALE]).repartition(2)
    failing_expr = F.expr("if(event_timestamp = 30, raise_error('lost'), items)")
    with pytest.raises(Exception, match="lost"):
        refresh.refresh(source_df.withColumn("items", failing_expr), warehouse)
    assert read_report_bytes(warehouse) == reports_before
    assert set(refresh.refresh(source_df, warehouse).values()) == {5}
    assert warehouse.landing.read({"20210120"}).count() == 1


def test_failed_rebuild_keeps_previous_mart_queryable(spark, warehouse):
    refresh.refresh(make_df(spark, golden.EVENTS), warehouse)
    failing_df = make_df(spark, golden.DAILY, DAILY.schema).repartition(2)
    failing_df = failing_df.withColumn(
        "total_orders", F.raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.write_mart(DAILY, failing_df)
    assert_rows(warehouse.read_mart(DAILY), golden.DAILY)
    assert_rows(spark.sql("SELECT * FROM daily_metrics"), golden.DAILY)


def test_registered_marts_reflect_subsequent_builds(spark, warehouse, tmp_path):
    refresh.refresh(make_df(spark, golden.EVENTS), warehouse)
    reader_session = spark.newSession()
    reader_session.sql("CREATE DATABASE IF NOT EXISTS shop")
    Warehouse(reader_session, warehouse.root).name_marts()
    cli.main(["name-marts", "--root", warehouse.root, "--database", "shop"])
    for rows in ([], golden.PRODUCTS[:1]):
        warehouse.write_mart(PRODUCTS, make_df(spark, rows, PRODUCTS.schema))
        for name in ("top_products", "shop.top_products"):
            assert_rows(reader_session.sql(f"SELECT * FROM {name}"), rows)
    output_path = f"{tmp_path}/answer"
    cli.main(
        [
            "sql",
            "SELECT * FROM weekly_metrics",
            "--root",
            warehouse.root,
            "--output",
            output_path,
        ]
    )
    assert_rows(spark.read.parquet(output_path), golden.WEEKLY)


def test_single_day_refresh_preserves_full_product_report(spark, warehouse):
    source_df = make_df(spark, golden.EVENTS)
    refresh.refresh(source_df.filter("event_date != '20210101'"), warehouse)
    refresh.refresh(source_df, warehouse, DayRange("20210101", "20210101"))
    assert_golden_reports(warehouse)


def test_cli_daily_ingests_one_partition_and_reports_on_full_history(
    spark, warehouse, tmp_path
):
    source_df = make_df(spark, golden.EVENTS)
    source_df.write.partitionBy("event_date").parquet(f"{tmp_path}/shards")
    ingest(source_df.filter("event_date != '20210101'"), warehouse.landing)
    path_args = ["--root", warehouse.root, "--source", f"{tmp_path}/shards"]
    cli.main(["daily", *path_args, "--run-date", "2021-01-02", "--retries", "0"])
    assert_golden_reports(warehouse)


def test_empty_load_fails_daily_pipeline_before_rebuild(spark, warehouse, caplog):
    source_df = make_df(spark, golden.EVENTS)
    refresh.refresh(source_df, warehouse)
    assert "empty load: no rows for 20210131" in caplog.text
    paths_before = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(QualityError, match="empty load: no rows for 20210125"):
        refresh.run_daily_pipeline(
            lambda: source_df, warehouse, date(2021, 1, 26), first_wait=0
        )
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_daily_pipeline_retries_until_late_export_arrives(spark, warehouse):
    exports = iter([golden.EVENTS] * 3 + [[*golden.EVENTS, LATER_SALE]])
    row_counts = refresh.run_daily_pipeline(
        lambda: make_df(spark, next(exports)),
        warehouse,
        date(2021, 1, 21),
        first_wait=0,
    )
    assert row_counts == {"Daily Metrics": 1, "Weekly Metrics": 1, "Top Products": 5}


def test_empty_mart_is_not_published(spark, warehouse):
    with pytest.raises(QualityError, match=r"daily_metrics: row_count\(\*\)"):
        refresh.refresh(
            make_df(spark, golden.EVENTS), warehouse, DayRange("20201230", "20201230")
        )
    assert read_report_bytes(warehouse) == []


def test_export_requires_all_three_marts(spark, warehouse):
    warehouse.write_mart(DAILY, make_df(spark, golden.DAILY, DAILY.schema))
    with pytest.raises(FileNotFoundError, match="weekly_metrics"):
        refresh.export_reports(warehouse)
    assert read_report_bytes(warehouse) == []


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        (golden.DAILY + golden.DAILY[:1], r"unique\(event_date\)"),
        (
            [(golden.DAILY[0][0], None, *golden.DAILY[0][2:])],
            r"not_null\(gross_revenue\)",
        ),
    ],
)
def test_quality_checks_reject_invalid_rows(spark, rows, complaint):
    with pytest.raises(QualityError, match=complaint):
        enforce_checks(check_mart(DAILY, make_df(spark, rows, DAILY.schema)))


def test_job_retries_three_times_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(refresh, "sleep", delays.append)
    with pytest.raises(ZeroDivisionError):
        refresh.with_retries(lambda: 1 / 0)
    assert delays == [10, 20, 40]
    divisors = iter([0, 0, 2])
    assert refresh.with_retries(lambda: 1 / next(divisors)) == 0.5


def test_cli_runs_full_refresh(warehouse, tmp_path):
    write_tables(tmp_path, shop_events=golden.EVENTS)
    source_path = f"{tmp_path}/shop_events.parquet"
    cli.main(
        [
            "refresh",
            "--root",
            warehouse.root,
            "--source",
            source_path,
            "--year-basis",
            "iso",
        ]
    )
    assert_golden_reports(warehouse, weekly=golden.WEEKLY_ISO)


def test_cli_runs_each_stage_separately(warehouse, tmp_path):
    write_tables(tmp_path, shop_events=golden.EVENTS)
    root_args = ["--root", warehouse.root]
    source_args = ["--source", f"{tmp_path}/shop_events.parquet"]
    cli.main(
        ["ingest-previous-day", *root_args, *source_args, "--run-date", "2021-01-01"]
    )
    assert warehouse.landing.read().count() == 2
    for command in ("ingest", "merge-late-events", "transform"):
        cli.main([command, *root_args, *source_args])
    for command in ("repair-double-loads", "update-buyers", "restate", "export"):
        cli.main([command, *root_args])
    assert_golden_reports(warehouse)
    assert warehouse.buyers.read().count() == 3


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_cli_reads_only_requested_partition(spark, warehouse, tmp_path, file_format):
    source_dir = tmp_path / "shards"
    make_df(spark, golden.EVENTS).write.partitionBy("event_date").save(
        str(source_dir), file_format
    )
    # Add a deliberately corrupt file so that reading this partition fails.
    (source_dir / "event_date=20210101" / "part-9").write_text(
        "neither rows nor columns"
    )
    source_args = [
        "--source",
        str(source_dir),
        "--source-format",
        file_format,
        "--sharded-source",
    ]
    command = [
        "ingest-previous-day",
        "--root",
        warehouse.root,
        *source_args,
        "--run-date",
    ]
    cli.main([*command, "2021-01-01"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        cli.main([*command, "2021-01-02"])
    assert tuples(warehouse.landing.read().select("event_date")) == [("20201231",)] * 2


def test_cli_ingests_date_sharded_tables_from_glob(spark, warehouse, tmp_path):
    for day in ("20201231", "20210101"):
        rows = [row for row in golden.EVENTS if row["event_date"] == day]
        make_df(spark, rows).write.parquet(f"{tmp_path}/events_{day}")
    cli.main(["ingest", "--root", warehouse.root, "--source", f"{tmp_path}/events_*"])
    assert warehouse.landing.read().count() == 5


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, shop_events=golden.EVENTS)
    cli.main(
        [
            "query",
            "top_products",
            "--data-dir",
            data_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), golden.PRODUCTS)


def test_cli_rejects_invalid_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["ingest", "--root", "unused", "--source", "unused", "--start", "20201301"]
        )
    assert "not a day written yyyyMMdd" in capsys.readouterr().err
