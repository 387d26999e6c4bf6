"""The daily pipeline and its transform and export stages. Each stage can also run independently."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from time import sleep
from typing import TypeVar

from pyspark.sql import DataFrame

from tillwork.functions.days import DEFAULT_RANGE, DayRange
from tillwork.marts.catalog import DAILY, MARTS, PRODUCTS, WEEKLY, Mart
from tillwork.marts.kpis import daily_and_weekly_metrics
from tillwork.marts.products import top_products
from tillwork.operators.events import stage_events
from tillwork.operators.joins import union_all
from tillwork.plans.concurrency import run_concurrently
from tillwork.plans.ingest import DayLoadResult, ingest, ingest_previous_day
from tillwork.plans.warehouse import Warehouse
from tillwork.quality.gate import QualityError, check_mart, enforce_checks
from tillwork.sources.scratch import releasing
from tillwork.sources.tables import register_temp_view

log = logging.getLogger(__name__)

Result = TypeVar("Result")

STAGING_VIEW = "stg_events"


def create_staging_view(raw: DataFrame) -> DataFrame:
    """Register the cleaned events as the temp view ``stg_events`` without materializing them."""
    return register_temp_view(stage_events(raw), STAGING_VIEW)


def build_marts(
    raw: DataFrame,
    source: DataFrame,
    warehouse: Warehouse,
    product_days: DayRange = DEFAULT_RANGE,
    year_basis: str = "calendar",
) -> None:
    """Create the staging view, overwrite all three marts and register them as SQL views.

    The KPI marts are rebuilt from the full history because backfilling a date changes which
    customers count as new on later dates.
    """

    @releasing()
    def build_kpi_marts() -> None:
        kpi_marts = [
            *zip(
                (DAILY, WEEKLY),
                daily_and_weekly_metrics(create_staging_view(raw), year_basis),
            )
        ]
        run_concurrently(
            warehouse.spark,
            kpi_marts,
            lambda mart_and_df: warehouse.write_mart(*mart_and_df),
        )

    @releasing()
    def build_product_mart() -> None:
        warehouse.write_mart(PRODUCTS, top_products(source, product_days))

    run_concurrently(
        warehouse.spark, [build_kpi_marts, build_product_mart], lambda build: build()
    )
    warehouse.name_marts()
    log.info("rebuilt %s", ", ".join(mart.name for mart in MARTS))


def check_marts(warehouse: Warehouse, min_rows: int = 1) -> DataFrame:
    """Run quality checks on the stored marts and return one row per check."""
    return union_all(
        check_mart(mart, warehouse.read_mart(mart), min_rows) for mart in MARTS
    )


def export_reports(warehouse: Warehouse) -> dict[str, int]:
    """Publish each stored mart as a report and return the row count per report.

    All marts are opened first, so a missing mart fails the stage before any report is modified.
    """
    mart_dfs = {mart: warehouse.read_mart(mart) for mart in MARTS}

    def publish(mart: Mart) -> tuple[str, int]:
        row_count = warehouse.reports.publish(mart.title, mart_dfs[mart])
        log.info("published %r: %d rows", mart.title, row_count)
        return mart.title, row_count

    return dict(run_concurrently(warehouse.spark, MARTS, publish))


def refresh(
    source: DataFrame,
    warehouse: Warehouse,
    days: DayRange = DEFAULT_RANGE,
    reload_days: int = 0,
    year_basis: str = "calendar",
    min_rows: int = 1,
    product_days: DayRange = DEFAULT_RANGE,
) -> dict[str, int]:
    """Load ``days``, then transform, validate and publish. A failed stage raises and aborts the run.

    The product mart covers ``product_days`` regardless of which dates are loaded. A range with no
    rows fails in the same way as an empty mart; if only the last day is empty, a warning is logged.
    """
    loads = ingest(source, warehouse.landing, days, reload_days)
    if min_rows:
        check_loads(loads)
    return _rebuild_and_publish(source, warehouse, product_days, year_basis, min_rows)


def run_daily_pipeline(
    read_source: Callable[[], DataFrame],
    warehouse: Warehouse,
    run_date: date,
    product_days: DayRange = DEFAULT_RANGE,
    year_basis: str = "calendar",
    retries: int = 3,
    first_wait: float = 10.0,
    on_load: Callable[[DayLoadResult], None] = lambda load: None,
) -> dict[str, int]:
    """Load the day before ``run_date``, then fully rebuild, validate and publish the marts.

    If that day has no rows, QualityError is raised before any rebuild, regardless of existing
    history. Each attempt re-reads the source so that retries pick up a late-arriving export.
    ``on_load`` is called with each attempt's load result, even if the attempt later fails.
    """

    def run_attempt() -> dict[str, int]:
        source = read_source()
        load = ingest_previous_day(source, warehouse.landing, run_date)
        on_load(load)
        check_loads([load])
        return _rebuild_and_publish(source, warehouse, product_days, year_basis)

    return with_retries(run_attempt, retries, first_wait)


def check_loads(loads: Sequence[DayLoadResult]) -> None:
    """Warn if the latest requested date is empty, and raise QualityError if all dates are empty."""
    if loads and loads[-1].status == "empty":
        message = f"empty load: no rows for {loads[-1].event_date}"
        log.warning(message)
        if all(load.status == "empty" for load in loads):
            raise QualityError(message)


def with_retries(
    job: Callable[[], Result], retries: int = 3, first_wait: float = 10.0
) -> Result:
    """Run an idempotent job, retrying with exponential backoff from ``first_wait`` seconds."""
    for attempt in range(retries):
        try:
            return job()
        except Exception as error:
            delay, is_unexpected = first_wait * 2**attempt, not isinstance(
                error, QualityError
            )
            log.error(
                "attempt %d failed; retrying in %g s",
                attempt + 1,
                delay,
                exc_info=is_unexpected,
            )
            sleep(delay)
    return job()


def _rebuild_and_publish(
    source: DataFrame,
    warehouse: Warehouse,
    product_days: DayRange,
    year_basis: str,
    min_rows: int = 1,
) -> dict[str, int]:
    build_marts(warehouse.landing.read(), source, warehouse, product_days, year_basis)
    enforce_checks(check_marts(warehouse, min_rows))
    return export_reports(warehouse)
