"""Incrementally load missing date partitions from the nested source into the landing table.

There is no separate state table. A date counts as loaded once the table has a row for it, and each
partition is written atomically, so any run is safe to repeat.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import DEFAULT_RANGE, DayRange
from tillwork.operators.events import flatten_events
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.tables import filter_by_dates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayLoadResult:
    """Row counts and load status for one requested date."""

    event_date: str
    rows_before: int
    rows_added: int

    @property
    def status(self) -> str:
        """``ingested``, ``replaced``, ``skipped``, or ``empty`` if neither table has the date."""
        if self.rows_added:
            return "replaced" if self.rows_before else "ingested"
        return "skipped" if self.rows_before else "empty"


def loaded_date_counts(events: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each date present in ``events``."""
    return events.groupBy("event_date").agg(F.count("*").alias("row_count"))


def missing_dates(date_spine: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return the requested dates that have no rows in the landing table."""
    return date_spine.join(
        raw_events.select("event_date").distinct(), "event_date", "left_anti"
    )


def ingest_summary(date_spine: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Count the requested dates that a load would try to ingest or would skip, as a dry run."""
    return date_spine.join(loaded_date_counts(raw_events), "event_date", "left").agg(
        F.count_if(F.isnull("row_count")).alias("days_to_ingest"),
        F.count("row_count").alias("days_to_skip"),
    )


def ingest(
    source: DataFrame,
    landing: DatePartitionedTable,
    days: DayRange = DEFAULT_RANGE,
    reload_days: int = 0,
) -> list[DayLoadResult]:
    """Load the missing dates in a range with a single write, skipping existing partitions.

    The last ``reload_days`` days of the range are reloaded to pick up late-arriving events. Dates
    missing from the source are left unchanged and retried on the next run.
    """
    if reload_days < 0:
        raise ValueError(f"reload_days must not be negative, got {reload_days}")
    existing_counts = _collect_day_counts(landing.read(days))
    reload_start = len(days) - reload_days
    dates_to_load = [
        day
        for i, day in enumerate(days)
        if day not in existing_counts or i >= reload_start
    ]
    source_counts = (
        _collect_day_counts(filter_by_dates(source, dates_to_load))
        if dates_to_load
        else {}
    )
    if source_counts:
        landing.write_days(flatten_events(filter_by_dates(source, source_counts)))

    results = [
        DayLoadResult(day, existing_counts.get(day, 0), source_counts.get(day, 0))
        for day in days
    ]
    status_counts = Counter(result.status for result in results)
    log.info(
        "%s..%s: %d days ingested, %d replaced, %d skipped, %d empty",
        days.start,
        days.end,
        *(
            status_counts[status]
            for status in ("ingested", "replaced", "skipped", "empty")
        ),
    )
    return results


def ingest_previous_day(
    source: DataFrame, landing: DatePartitionedTable, run_date: date
) -> DayLoadResult:
    """Run the scheduled morning load for the day before ``run_date``, unless already loaded."""
    (result,) = ingest(source, landing, DayRange.day_before(run_date))
    return result


def _collect_day_counts(events: DataFrame) -> dict[str, int]:
    """Collect row counts to the driver, at most one per requested date."""
    return dict(loaded_date_counts(events).collect())
