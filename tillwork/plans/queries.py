"""Entry points that run the pipeline jobs against a data directory.

Each function runs a job in a temporary warehouse under the shared scratch directory and reads back
its output. The data directory is read-only: jobs that modify the landing table run on a copy.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import inputs, schemas
from tillwork.functions.days import DEFAULT_RANGE, DayRange
from tillwork.functions.events import USER
from tillwork.functions.numbers import exact, total
from tillwork.marts import kpis, products
from tillwork.marts.catalog import DAILY, MARTS, PRODUCTS, WEEKLY, Mart
from tillwork.operators import events
from tillwork.operators.calendar import date_spine
from tillwork.operators.joins import union_all
from tillwork.plans import ingest, maintenance, refresh
from tillwork.plans.feed import FeedTables, ingest_feed
from tillwork.plans.ingest import DayLoadResult
from tillwork.plans.warehouse import Warehouse, create_temp_warehouse
from tillwork.quality.gate import QualityError
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.scratch import materialize, create_scratch_dir
from tillwork.sources.tables import (
    column_names,
    create_empty_dataframe,
    filter_by_date_range,
)

# Run dates covering an already loaded day, a new day, a rerun and a day missing from the source.
TRIAL_RUN_DATES = (
    date(2020, 11, 16),
    date(2020, 11, 17),
    date(2020, 11, 17),
    date(2021, 1, 7),
)

# Run dates covering an already loaded day, a new day and a day missing from the source.
TRIAL_SCHEDULE = (date(2020, 11, 16), date(2020, 12, 2), date(2021, 1, 7))

# A date range whose last three days span the end of the loaded history.
TRIAL_RELOAD_RANGE = DayRange("20201101", "20201116")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, flattening all source events into a new landing table."""
    landing = create_temp_warehouse(spark).landing
    landing.write_days(events.flatten_events(inputs.shop_events(spark, data_dir)))
    return landing.read()


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the staging view over the landing table."""
    return refresh.create_staging_view(inputs.raw_events(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily mart and read it back, ordered by date."""
    return _round_trip_mart(
        DAILY, kpis.daily_metrics(inputs.read_cleaned_events(spark, data_dir))
    )


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly mart and read it back in order. A week spanning two years has two rows."""
    return _round_trip_mart(
        WEEKLY, kpis.weekly_metrics(inputs.read_cleaned_events(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product mart and read it back, best seller first."""
    return _round_trip_mart(
        PRODUCTS, products.top_products(inputs.shop_events(spark, data_dir))
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage and return each mart's row count, totals and key range."""
    warehouse = _create_warehouse_with_marts(spark, data_dir)

    def summarize_mart(mart: Mart) -> DataFrame:
        mart_df = warehouse.read_mart(mart)
        return mart_df.agg(
            F.lit(mart.name).alias("mart"),
            *_mart_total_columns(mart),
            F.min(mart_df.columns[0]).cast("string").alias("first_key"),
            F.max(mart_df.columns[0]).cast("string").alias("last_key"),
        )

    return union_all(map(summarize_mart, MARTS))


def mart_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality check results for newly built marts. Blocking failures abort the daily run."""
    return refresh.check_marts(_create_warehouse_with_marts(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export stage and return one row per cell of the three reports, including headers."""
    warehouse = _create_warehouse_with_marts(spark, data_dir)
    refresh.export_reports(warehouse)
    lines = _read_published_lines(warehouse)
    cells = lines.select(
        "report", "row_no", F.posexplode("cells").alias("column_no", "cell")
    )
    return cells.withColumn("column_no", F.col("column_no").cast("long") + 1)


def refresh_reports(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_RANGE
) -> DataFrame:
    """Run the full pipeline and return the label and key metrics of each published row.

    A date range with no sales is valid here, so empty marts are published rather than rejected.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)
    refresh.refresh(inputs.shop_events(spark, data_dir), warehouse, days, min_rows=0)

    def extract_metric(get_column_name: Callable[[Mart], str]) -> Column:
        cells = (
            F.when(F.col("report") == mart.title, F.col("cells")[index])
            for mart in MARTS
            for index, name in enumerate(column_names(mart.schema))
            if name == get_column_name(mart)
        )
        return F.nullif(F.coalesce(*cells), F.lit(""))

    return (
        _read_published_lines(warehouse)
        .filter("row_no > 0")
        .select(
            "report",
            "row_no",
            F.col("cells")[0].alias("label"),
            extract_metric(lambda mart: mart.revenue_column)
            .cast("double")
            .alias("revenue"),
            extract_metric(lambda mart: mart.orders_column)
            .cast("long")
            .alias("order_count"),
            extract_metric(lambda _: "new_customers")
            .cast("long")
            .alias("new_customers"),
            extract_metric(lambda _: "total_sessions")
            .cast("long")
            .alias("total_sessions"),
        )
    )


def scheduled_daily_run(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = TRIAL_SCHEDULE
) -> DataFrame:
    """Run the daily pipeline for each date and return each run's load result and report totals."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    read_source = partial(inputs.shop_events, spark, data_dir)
    reports = warehouse.reports

    def summarize_report(mart: Mart) -> DataFrame:
        title, schema = mart.title, mart.schema
        df = (
            reports.read(title, schema)
            if reports.has(title)
            else create_empty_dataframe(spark, schema)
        )
        return df.agg(F.lit(title).alias("report"), *_mart_total_columns(mart))

    loads, run_summaries = [], []
    for run_no, run_date in enumerate(run_dates, start=1):
        run_columns = {"run_no": F.lit(run_no), "published": F.lit(True)}
        attempts = []
        try:
            refresh.run_daily_pipeline(
                read_source, warehouse, run_date, first_wait=0, on_load=attempts.append
            )
        except QualityError:
            run_columns["published"] = F.lit(False)
        loads.append(attempts[0])
        run_summaries.append(
            materialize(
                union_all(map(summarize_report, MARTS)).withColumns(run_columns)
            )
        )
    load_log = _build_load_log(spark, loads, run_no=range(1, len(loads) + 1))
    return load_log.join(union_all(run_summaries), "run_no").select(
        *("run_no", "report", "event_date", "status", "rows_added", "published"),
        *("row_count", "revenue", "order_count"),
    )


def query_marts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each mart's view for its top ten rows by revenue, before and after a load and rebuild."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    source = inputs.shop_events(spark, data_dir)

    def build_top_rows_sql(mart: Mart) -> str:
        columns = column_names(mart.schema)
        order_by = f"ORDER BY {mart.revenue_column} DESC, {', '.join(columns)}"
        total_sql = f"SELECT sum(CAST({mart.revenue_column} AS DECIMAL(28, 2))) FROM {mart.name}"
        return f"""
            SELECT '{mart.name}' AS mart, bigint(row_number() OVER ({order_by})) AS position,
                   string({columns[0]}) AS label, {mart.revenue_column} AS revenue,
                   {mart.orders_column} AS order_count,
                   try_divide(100 * {mart.revenue_column}, ({total_sql})) AS share_pct
            FROM (SELECT * FROM {mart.name} {order_by} LIMIT 10)
        """

    def build_and_query(build_no: int) -> DataFrame:
        refresh.build_marts(warehouse.landing.read(), source, warehouse)
        result = spark.sql(" UNION ALL ".join(map(build_top_rows_sql, MARTS)))
        return materialize(
            result.select(F.lit(build_no).cast("long").alias("build_no"), "*")
        )

    before = build_and_query(1)
    ingest.ingest(source, warehouse.landing)
    return before.union(build_and_query(2))


def loaded_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each loaded date."""
    return ingest.loaded_date_counts(inputs.raw_events(spark, data_dir))


def missing_dates(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_RANGE
) -> DataFrame:
    """Return the requested dates that are missing from the landing table."""
    raw = filter_by_date_range(inputs.raw_events(spark, data_dir), days)
    return ingest.missing_dates(date_spine(spark, days), raw)


def ingest_summary(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_RANGE
) -> DataFrame:
    """Count how many of the requested dates a load would try to ingest and how many it would skip."""
    raw = filter_by_date_range(inputs.raw_events(spark, data_dir), days)
    return ingest.ingest_summary(date_spine(spark, days), raw)


def incremental_ingest(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_RANGE
) -> DataFrame:
    """Run the load stage and return each requested date's load result and post-load totals."""
    landing = _create_warehouse_with_history(spark, data_dir).landing
    loads = ingest.ingest(inputs.shop_events(spark, data_dir), landing, days)
    daily_totals = (
        landing.read(days)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count("session_id").alias("rows_with_session"),
            F.sum("purchase_revenue").alias("revenue"),
        )
    )
    return (
        _build_load_log(spark, loads)
        .drop("rows_before")
        .join(daily_totals, "event_date", "left")
        .fillna(0)
    )


def reload_late_days(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = TRIAL_RELOAD_RANGE,
    reload_days: int = 3,
) -> DataFrame:
    """Load a range, overwriting its last days, and return row counts per date before and after."""
    landing = _create_warehouse_with_history(spark, data_dir).landing
    loads = ingest.ingest(
        inputs.shop_events(spark, data_dir), landing, days, reload_days
    )
    daily_totals = (
        landing.read(days)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("purchase_revenue").alias("revenue_after"),
        )
    )
    status = F.when(F.col("rows_added") > 0, F.col("status")).otherwise("unchanged")
    load_log = _build_load_log(spark, loads).select(
        "event_date", status.alias("status"), "rows_before"
    )
    return load_log.join(daily_totals, "event_date", "left").fillna(0)


def ingest_previous_day(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = TRIAL_RUN_DATES
) -> DataFrame:
    """Load the day before each run date and return each load's result and new table row count."""
    landing = _create_warehouse_with_history(spark, data_dir).landing
    source = inputs.shop_events(spark, data_dir)
    loads, row_counts = [], []
    for run_date in run_dates:
        loads.append(ingest.ingest_previous_day(source, landing, run_date))
        row_counts.append(landing.read().count())
    load_log = _build_load_log(
        spark, loads, run_no=range(1, len(loads) + 1), table_rows=row_counts
    )
    return load_log.select("run_no", "event_date", "status", "rows_added", "table_rows")


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving events for loaded dates into the landing table and return the new rows."""
    landing = _create_warehouse_with_history(spark, data_dir).landing
    inserted = maintenance.merge_late_events(
        inputs.shop_events(spark, data_dir), landing
    )
    return inserted.drop("ingested_at")


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only each date's latest load and report the row counts and revenue removed."""
    landing = _create_warehouse_with_history(spark, data_dir).landing
    repairs = maintenance.repair_double_loads(landing, force=True)
    counts_after = (
        landing.read().groupBy("event_date").agg(F.count("*").alias("rows_after"))
    )
    return repairs.join(counts_after, "event_date", "left").select(
        "event_date", "load_count", "rows_before", "rows_after", "revenue_removed"
    )


def upsert_first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the buyer table from loaded history, upsert source purchases and label each outcome."""
    buyers = create_temp_warehouse(spark).buyers
    initial_version = maintenance.upsert_first_purchases(
        inputs.raw_events(spark, data_dir), buyers
    )
    merged_version = maintenance.upsert_first_purchases(
        inputs.shop_events(spark, data_dir), buyers
    )
    before = buyers.read(initial_version).toDF(
        USER, "previous_first_date", "previous_last_date"
    )
    outcome = (
        F.when(F.isnull("previous_first_date"), "inserted")
        .when(F.col("first_purchase_date") != F.col("previous_first_date"), "updated")
        .when(F.col("last_purchase_date") != F.col("previous_last_date"), "updated")
        .otherwise("unchanged")
    )
    joined = buyers.read(merged_version).join(before, USER, "left")
    return joined.withColumn("outcome", outcome).drop("previous_last_date")


def restate_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart rows that change after a full backfill from the source."""
    warehouse = create_temp_warehouse(spark)
    warehouse.write_mart(
        DAILY, kpis.daily_metrics(inputs.read_cleaned_events(spark, data_dir))
    )
    backfilled = maintenance.backfilled_events(
        inputs.raw_events(spark, data_dir), inputs.shop_events(spark, data_dir)
    )
    kpi_columns = {
        "gross": "gross_revenue",
        "orders": "total_orders",
        "new_customers": "new_customers",
    }
    return maintenance.restate_daily_metrics(backfilled, warehouse).select(
        "event_date",
        "outcome",
        *(
            F.col(side)[kpi].alias(f"{label}_{side}")
            for label, kpi in kpi_columns.items()
            for side in ("before", "after")
        ),
    )


def scan_day_shards(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_RANGE
) -> DataFrame:
    """Partition the nested source by date, then count rows, parameters and items in a date range."""
    path = f"{create_scratch_dir(spark)}/shop_events"
    table = DatePartitionedTable(
        spark, path, schemas.SHOP_EVENTS_SCHEMA, regroup="auto"
    )
    table.write_days(inputs.shop_events(spark, data_dir))
    return (
        table.read(days)
        .groupBy("event_date", "event_name")
        .agg(
            F.count("*").alias("row_count"),
            total(F.array_size("event_params.key")).alias("param_count"),
            total(F.array_size("items.quantity")).alias("item_count"),
        )
    )


def ingest_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed and return each line's main fields, or the reason it was quarantined."""
    tables = FeedTables(spark, create_scratch_dir(spark))
    ingest_feed(inputs.event_feed(spark, data_dir), tables)
    fields = [
        *events.EVENT_KEY,
        "session_id",
        "country",
        "purchase_revenue",
        "item_count",
    ]
    loaded = tables.landing.read().select(
        "line_id", F.lit("ok").alias("status"), *fields
    )
    quarantined = tables.quarantine.read().select(
        "line_id", F.col("reason").alias("status")
    )
    return union_all([loaded, quarantined])


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    return create_temp_warehouse(spark, history=inputs.raw_events(spark, data_dir))


def _create_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    raw = inputs.raw_events(spark, data_dir)
    source = inputs.shop_events(spark, data_dir)
    refresh.build_marts(raw, source, warehouse)
    return warehouse


def _round_trip_mart(mart: Mart, df: DataFrame) -> DataFrame:
    warehouse = create_temp_warehouse(df.sparkSession)
    warehouse.write_mart(mart, df)
    return warehouse.read_mart(mart).orderBy(*mart.order)


def _mart_total_columns(mart: Mart) -> tuple[Column, ...]:
    return (
        F.count("*").alias("row_count"),
        total(exact(mart.revenue_column)).cast("double").alias("revenue"),
        total(mart.orders_column).alias("order_count"),
    )


def _read_published_lines(warehouse: Warehouse) -> DataFrame:
    column_counts = {mart.title: len(column_names(mart.schema)) for mart in MARTS}
    return warehouse.reports.read_lines(column_counts)


def _build_load_log(
    spark: SparkSession, loads: Sequence[DayLoadResult], **extra_columns: Sequence[int]
) -> DataFrame:
    """Return one row per load, with additional integer columns from ``extra_columns``."""
    columns = {
        "event_date": pa.array([load.event_date for load in loads], pa.string()),
        "status": pa.array([load.status for load in loads], pa.string()),
        "rows_before": pa.array([load.rows_before for load in loads], pa.int64()),
        "rows_added": pa.array([load.rows_added for load in loads], pa.int64()),
        **{
            name: pa.array(values, pa.int64()) for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))
