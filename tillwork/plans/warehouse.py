"""Storage layout of the warehouse tables under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwork import schemas
from tillwork.marts.catalog import MARTS, Mart
from tillwork.plans.concurrency import run_concurrently
from tillwork.sources import files
from tillwork.sources.day_table import DatePartitionedTable
from tillwork.sources.reports import ReportFolder
from tillwork.sources.scratch import create_scratch_dir
from tillwork.sources.tables import (
    get_current_partition_path,
    overwrite_table,
    read_table,
)
from tillwork.sources.versioned import KeyedTable, VersionedTable

_BUYERS_SCHEMA = (
    "user_pseudo_id STRING, first_purchase_date DATE, last_purchase_date DATE"
)


@dataclass(frozen=True)
class Warehouse:
    """Provides access to ``raw_events/``, ``buyers/``, ``marts/`` and ``reports/`` under ``root``.

    Set ``sharded_source`` if the source is partitioned by date, so loads skip their only shuffle.
    """

    spark: SparkSession
    root: str
    sharded_source: bool = False

    @property
    def landing(self) -> DatePartitionedTable:
        """The landing table of flattened raw events, sorted by event name within each file."""
        path = f"{self.root}/raw_events"
        repartition = not self.sharded_source
        return DatePartitionedTable(
            self.spark,
            path,
            schemas.RAW_EVENTS_SCHEMA,
            repartition,
            sort_by=("event_name",),
        )

    @property
    def buyers(self) -> KeyedTable:
        """The table of first and last purchase dates per buyer."""
        versioned_table = VersionedTable(
            self.spark, f"{self.root}/buyers", _BUYERS_SCHEMA
        )
        return KeyedTable(versioned_table, ("user_pseudo_id",))

    @property
    def reports(self) -> ReportFolder:
        """The published reports."""
        return ReportFolder(self.spark, f"{self.root}/reports")

    def write_mart(self, mart: Mart, df: DataFrame) -> None:
        """Overwrite a mart table. If the write fails, the previous version is preserved."""
        overwrite_table(df, self._mart_path(mart))

    def read_mart(self, mart: Mart) -> DataFrame:
        """Read a stored mart, raising FileNotFoundError if it has not been built."""
        return read_table(self.spark, self._built_folder(mart), mart.schema)

    def name_marts(self, database: str | None = None) -> None:
        """Register the stored marts as temp views, or as permanent views in ``database`` if given.

        Each view re-lists its files on every query, so it reflects the latest complete build,
        even one written by another application.
        """
        view_prefix = (
            f"VIEW {_quote_identifier(database)}." if database else "TEMPORARY VIEW "
        )

        def create_view(mart: Mart) -> None:
            path = _quote_identifier(self._built_folder(mart))
            self.spark.sql(
                f"CREATE OR REPLACE {view_prefix}{mart.name} AS SELECT * FROM parquet.{path}"
            )

        run_concurrently(self.spark, MARTS, create_view)

    def _built_folder(self, mart: Mart) -> str:
        path = get_current_partition_path(self._mart_path(mart))
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"the mart {mart.name} has not been built: {path}")
        return path

    def _mart_path(self, mart: Mart) -> str:
        return f"{self.root}/marts/{mart.name}"


def create_temp_warehouse(
    spark: SparkSession, history: DataFrame | None = None
) -> Warehouse:
    """Create an application-scoped warehouse, seeding its landing table with ``history`` if given."""
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    if history is not None:
        warehouse.landing.write_days(history)
    return warehouse


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
