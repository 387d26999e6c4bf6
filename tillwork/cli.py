"""The ``tillwork`` CLI, with one subcommand per job. Failed jobs exit with a non-zero status."""

import argparse
import logging
from collections.abc import Callable, Container, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwork import schemas
from tillwork.functions.days import (
    DEFAULT_RANGE,
    DayRange,
    format_date_string,
    parse_date_string,
)
from tillwork.plans import ingest, maintenance, refresh
from tillwork.plans.feed import FeedTables, ingest_feed
from tillwork.plans.warehouse import Warehouse
from tillwork.quality.gate import enforce_checks
from tillwork.registry import all_queries
from tillwork.sources import files
from tillwork.sources.day_table import DatePartitionedTable, is_partitioned_by_date
from tillwork.sources.tables import read_table
from tillwork.streaming import behaviour, loading, metrics

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "ingest-events": loading.EventIngestionJob,
    "close-days": loading.DailyCloseJob,
    "dedup-purchases": loading.PurchaseDeduplicationJob,
    "feed-windows": loading.FeedWindowMetricsJob,
    "daily-metrics": metrics.DailyMetricsJob,
    "top-products": metrics.TopProductsJob,
    "sessions": behaviour.SessionAggregationJob,
    "checkout-outcomes": behaviour.CheckoutOutcomesJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in a session configured by ``spark-submit`` or the Spark defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwork").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillwork {args.command}").getOrCreate()
    log.info("%s started", args.command)
    args.run(spark, args)
    log.info("%s finished", args.command)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the previous day, stop if it is empty, rebuild and validate marts, and publish reports."""
    product_days = _get_product_day_range(args)
    warehouse = _get_warehouse(spark, args)
    days = {*DayRange.day_before(args.run_date), *product_days}
    read_source = partial(_read_source, spark, args, days)
    refresh.run_daily_pipeline(
        read_source,
        warehouse,
        args.run_date,
        product_days,
        args.year_basis,
        args.retries,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load missing days in a date range, rebuild and validate marts, and publish reports."""
    days = DayRange(args.start, args.end)
    product_days = _get_product_day_range(args)
    warehouse = _get_warehouse(spark, args)

    def run_refresh() -> None:
        source = _read_source(spark, args, {*days, *product_days})
        refresh.refresh(
            source,
            warehouse,
            days,
            args.reload_days,
            args.year_basis,
            product_days=product_days,
        )

    refresh.with_retries(run_refresh, args.retries)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the days in a date range that are missing from the landing table."""
    days = DayRange(args.start, args.end)
    landing = _get_warehouse(spark, args).landing
    ingest.ingest(_read_source(spark, args, days), landing, days, args.reload_days)


def _ingest_previous_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the day before the run date, unless it is already loaded."""
    source = _read_source(spark, args, DayRange.day_before(args.run_date))
    ingest.ingest_previous_day(
        source, _get_warehouse(spark, args).landing, args.run_date
    )


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and validate the three marts."""
    days = _get_product_day_range(args)
    warehouse = _get_warehouse(spark, args)
    source = _read_source(spark, args, days)
    refresh.build_marts(
        warehouse.landing.read(), source, warehouse, days, args.year_basis
    )
    enforce_checks(refresh.check_marts(warehouse))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the stored marts and publish them as reports."""
    warehouse = Warehouse(spark, args.root)
    enforce_checks(refresh.check_marts(warehouse))
    refresh.export_reports(warehouse)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the stored marts, and write the result or show its first rows."""
    Warehouse(spark, args.root).name_marts()
    _write_or_show(spark.sql(args.statement), args)


def _register_mart_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the stored marts as permanent views in a database of the session catalog."""
    Warehouse(spark, args.root).name_marts(args.database)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the landing table's small files. Streaming tables can only be compacted to a copy."""
    landing = Warehouse(spark, args.into or args.root).landing
    if args.into:
        landing.write_days(Warehouse(spark, args.root).landing.read())
    log.info("%d days rewritten", len(maintenance.compact(landing, args.rows_per_file)))


def _merge_late_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late-arriving source events into previously loaded partitions."""
    landing = Warehouse(spark, args.root).landing
    late_events = maintenance.merge_late_events(_read_source(spark, args), landing)
    log.info("%d events added", late_events.count())


def _repair_double_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicate loads, keeping the latest load of each day."""
    load_stats = maintenance.repair_double_loads(
        Warehouse(spark, args.root).landing, args.force
    )
    log.info("%d days repaired", load_stats.filter("load_count > 1").count())


def _update_buyers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert first purchases from the landing table into the buyer table."""
    warehouse = Warehouse(spark, args.root)
    maintenance.upsert_first_purchases(warehouse.landing.read(), warehouse.buyers)


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate the daily mart from the landing table after a backfill."""
    warehouse = Warehouse(spark, args.root)
    changes = maintenance.restate_daily_metrics(warehouse.landing.read(), warehouse)
    log.info("%d days restated", changes.count())


def _ingest_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a table of JSON lines and quarantine invalid records."""
    lines = read_table(spark, args.feed, schemas.EVENT_FEED_SCHEMA)
    ingest_feed(lines, FeedTables(spark, args.root))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files arriving in an inbox directory."""
    STREAM_JOBS[args.job](spark, args.root).run(args.inbox, args.interval)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory, and write the result or show its first rows."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _read_source(
    spark: SparkSession, args: argparse.Namespace, days: Container[str] | None = None
) -> DataFrame:
    """Read nested source events. If partitioned by date, list files only for the given days."""
    if _is_sharded(spark, args):
        table = DatePartitionedTable(
            spark, args.source, schemas.EVENT_SCHEMA, file_format=args.source_format
        )
        if not files.exists(spark, table.path):
            raise FileNotFoundError(table.path)
        return table.read(days)
    return read_table(spark, args.source, schemas.EVENT_SCHEMA, args.source_format)


def _is_sharded(spark: SparkSession, args: argparse.Namespace) -> bool:
    if args.sharded_source is None:
        return is_partitioned_by_date(spark, args.source)
    return args.sharded_source


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.root, _is_sharded(spark, args))


def _get_product_day_range(args: argparse.Namespace) -> DayRange:
    return DayRange(args.products_from, args.products_to)


def _day(text: str) -> str:
    try:
        return format_date_string(parse_date_string(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a day written yyyyMMdd"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    root, source, days, run_date, marts, retries, output = parent_parsers
    root.add_argument(
        "--root", required=True, help="folder of the tables that the job keeps"
    )
    source.add_argument(
        "--source", required=True, help="file, folder or glob of the nested events"
    )
    source.add_argument(
        "--source-format", default="parquet", choices=["parquet", "orc", "json"]
    )
    source.add_argument(
        "--sharded-source",
        action=argparse.BooleanOptionalAction,
        help="whether it has one event_date=... folder per day; found out if not given",
    )
    days.add_argument(
        "--start", type=_day, default=DEFAULT_RANGE.start, help="first day, yyyyMMdd"
    )
    days.add_argument(
        "--end", type=_day, default=DEFAULT_RANGE.end, help="last day, yyyyMMdd"
    )
    days.add_argument(
        "--reload-days", type=int, default=0, help="final days to load afresh"
    )
    today = datetime.now(timezone.utc).date()
    run_date.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="yyyy-MM-dd"
    )
    for bound, day in (("from", DEFAULT_RANGE.start), ("to", DEFAULT_RANGE.end)):
        marts.add_argument(
            f"--products-{bound}", type=_day, default=day, help="of top_products"
        )
    marts.add_argument("--year-basis", default="calendar", choices=["calendar", "iso"])
    retries.add_argument("--retries", type=int, default=3, choices=range(4))
    output.add_argument("--output", help="new folder for the result, as Parquet")

    parser = argparse.ArgumentParser(
        prog="tillwork", description="Web-shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _daily, root, source, run_date, marts, retries)
    add_command("refresh", _refresh, root, source, days, marts, retries)
    add_command("ingest", _ingest, root, source, days)
    add_command("ingest-previous-day", _ingest_previous_day, root, source, run_date)
    add_command("transform", _transform, root, source, marts)
    add_command("export", _export, root)
    add_command("sql", _run_sql, root, output).add_argument("statement")
    add_command("name-marts", _register_mart_views, root).add_argument(
        "--database", required=True
    )
    compact = add_command("compact", _compact, root)
    compact.add_argument("--rows-per-file", type=int, default=1_000_000)
    compact.add_argument(
        "--into", help="another root, whose landing table takes the days instead"
    )
    add_command("merge-late-events", _merge_late_events, root, source)
    repair = add_command("repair-double-loads", _repair_double_loads, root)
    repair.add_argument(
        "--force", action="store_true", help="even if an earlier load was larger"
    )
    add_command("update-buyers", _update_buyers, root)
    add_command("restate", _restate, root)
    feed = add_command("ingest-feed", _ingest_feed, root)
    feed.add_argument("--feed", required=True, help="Parquet table of the lines")
    stream = add_command("stream", _run_stream, root)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which input files appear"
    )
    stream.add_argument(
        "--interval", help="keep running, e.g. '5 minutes'; else catch up and stop"
    )
    query = add_command("query", _run_query, output)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
    return parser
