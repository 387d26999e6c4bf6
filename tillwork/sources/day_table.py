"""Reads and writes for tables partitioned by ``event_date``."""

import secrets
import uuid
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import safe_divide, zero_fill
from tillwork.operators.calendar import collect_event_dates
from tillwork.sources import files
from tillwork.sources.settings import default_settings
from tillwork.sources.tables import (
    column_names,
    create_empty_dataframe,
    filter_by_dates,
    read_table,
    create_strict_reader,
)

_PARTITION_PREFIX = "event_date="
_REWRITE_PREFIX = "_rewrite-"
_STREAM_METADATA_DIR = "_spark_metadata"
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}

# Past these thresholds, the small files from an unshuffled write cost more than the shuffle.
_MAX_FILES_PER_TASK = 32
_MIN_ROWS_PER_FILE = 10_000

# By default, Spark bin-packs input files into tasks by size, which mixes unrelated dates.
_ONE_INPUT_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "128m"}

# Default Parquet buffer sizes per open file.
_PARQUET_BUFFER_BYTES = {
    "parquet.block.size": 128 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.dictionary.page.size": 1 << 20,
}


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``event_date``. Concurrent writers are not supported.

    With ``regroup``, rows are rebalanced by date before a write: Spark splits skewed partitions
    and coalesces small ones to produce evenly sized files. Disable it to avoid the shuffle when
    the input is already partitioned by date. Rows within each file are sorted by ``sort_by``,
    which enables page skipping for filters on those columns.

    ``regroup="auto"`` is for copying stored data to a Parquet table without ``sort_by``. It scans
    the dates first and skips the shuffle if tasks have many rows for few dates, as in a log.

    Tables written by a streaming query are read-only.
    """

    spark: SparkSession
    path: str
    schema: str
    regroup: bool | Literal["auto"] = True
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def read(self, dates: Container[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions.

        A missing table or partition reads as empty. Any other error is raised.
        """
        names = files.list_child_names(self.spark, self.path)
        selected_dates = {
            date for date in self._days_among(names) if dates is None or date in dates
        }
        if _STREAM_METADATA_DIR in names:
            # Reading from the root makes Spark use the metadata log and skip uncommitted files.
            return filter_by_dates(
                read_table(self.spark, self.path, self.schema), selected_dates
            )
        if staging_dir := self._unfinished_rewrite(names):
            staged_df = read_table(self.spark, f"{staging_dir}/rows", self.schema)
            staged_dates = {
                date
                for date in collect_event_dates(staged_df)
                if dates is None or date in dates
            }
            return self._read_folders(selected_dates - staged_dates).union(
                filter_by_dates(staged_df, staged_dates)
            )
        return self._read_folders(selected_dates)

    def file_counts(self) -> Counter[str]:
        """Return the number of data files in each date partition."""
        partition_dirs = (path.rsplit("/", 2)[1] for path in self.read().inputFiles())
        return Counter(name.removeprefix(_PARTITION_PREFIX) for name in partition_dirs)

    def write_days(self, df: DataFrame) -> None:
        """Add or overwrite the date partitions present in ``df``, leaving the others unchanged.

        Spark stages the files and moves each partition into place only after the whole job
        succeeds, so an interrupted write never leaves a partially written partition.
        """
        self._write(df, "overwrite", _DYNAMIC_OVERWRITE_OPTIONS)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        # A unique attempt ID keeps this write from committing files staged by a killed job.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        self._write(
            df, "append", {"mapreduce.job.application.attempt.id": str(attempt_id)}
        )

    def rewrite_days(self, df: DataFrame, rows_per_file: int) -> None:
        """Compact partitions into the fewest files, given their rows with a zero-based ``row_no``.

        Replacing a partition is a non-atomic delete and rename of the only copy of its data, so
        the rows are first written to a staging directory. Until all partitions are replaced,
        reads use the staged rows and ``finish_rewrite`` can resume the rewrite.
        """
        self._require_writable()
        staging_dir = f"{self.path}/{_REWRITE_PREFIX}{uuid.uuid4().hex}"
        files.create_owned_dir(self.spark, staging_dir)
        df.select(*column_names(self.schema), "row_no").write.parquet(
            f"{staging_dir}/rows"
        )
        files.create_owned_dir(self.spark, f"{staging_dir}/saved")
        self.finish_rewrite(rows_per_file)

    def finish_rewrite(self, rows_per_file: int) -> None:
        """Commit the staged partitions of a pending rewrite, if there is one.

        A staging directory from an earlier application is only marked as used, so it can be deleted.
        """
        staging_dir = self._unfinished_rewrite(
            files.list_child_names(self.spark, self.path)
        )
        if not staging_dir:
            return
        file_keys = ["event_date", F.expr(f"row_no DIV {rows_per_file}")]
        staged_df = read_table(
            self.spark, f"{staging_dir}/rows", f"{self.schema}, row_no BIGINT"
        )
        sorted_df = (
            staged_df.repartition(*file_keys)
            .sortWithinPartitions(*file_keys, *self.sort_by)
            .drop("row_no")
        )
        self._save(
            sorted_df,
            "overwrite",
            {**_DYNAMIC_OVERWRITE_OPTIONS, "maxRecordsPerFile": rows_per_file},
        )
        files.create_marker(self.spark, f"{staging_dir}/used")
        if files.is_owned_dir(staging_dir):
            # Remove the marker first so a partially deleted staging directory never looks complete.
            files.remove_owned_dir(self.spark, f"{staging_dir}/saved")
            files.remove_owned_dir(self.spark, staging_dir)

    def _write(self, df: DataFrame, mode: str, options: dict) -> None:
        self._require_writable()
        df = df.select(*column_names(self.schema))
        if (
            self.regroup == "auto"
            and self.file_format == "parquet"
            and not self.sort_by
        ):
            with default_settings(df.sparkSession, _ONE_INPUT_FILE_PER_TASK):
                files_per_task, rows_per_file = _estimate_unshuffled_files(df)
                if (
                    files_per_task <= _MAX_FILES_PER_TASK
                    and rows_per_file >= _MIN_ROWS_PER_FILE
                ):
                    self._save_unsorted(df, mode, options, files_per_task)
                    return
        if self.regroup:
            df = df.hint("rebalance", "event_date")
        self._save(df.sortWithinPartitions("event_date", *self.sort_by), mode, options)

    def _save_unsorted(
        self, df: DataFrame, mode: str, options: dict, max_open_files: int
    ) -> None:
        """Write with one open file per date in each task, sharing a single file's buffer budget."""
        buffer_options = {
            name: size // max_open_files for name, size in _PARQUET_BUFFER_BYTES.items()
        }
        # Spark falls back to sorting the remaining rows as soon as a task reaches this limit.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(max_open_files + 1)
        }
        with default_settings(df.sparkSession, writer_conf):
            self._save(df, mode, {**buffer_options, **options})

    def _save(self, df: DataFrame, mode: str, options: dict) -> None:
        # Every date needs a file regardless of size, so even small writes should use all cores.
        coalesce_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        with default_settings(df.sparkSession, coalesce_conf):
            df.write.save(self.path, self.file_format, mode, "event_date", **options)

    def _require_writable(self) -> None:
        names = files.list_child_names(self.spark, self.path)
        if _STREAM_METADATA_DIR in names:
            raise PermissionError(
                f"{self.path} belongs to a stream, whose log lists its files"
            )
        if self._unfinished_rewrite(names):
            raise PermissionError(
                f"{self.path} is half compacted; run the compaction again first"
            )

    def _unfinished_rewrite(self, names: list[str]) -> str | None:
        staging_dirs = (
            f"{self.path}/{name}" for name in names if name.startswith(_REWRITE_PREFIX)
        )
        return next(filter(self._is_saved_and_unused, staging_dirs), None)

    def _is_saved_and_unused(self, staging_dir: str) -> bool:
        return files.list_child_names(self.spark, staging_dir) == ["rows", "saved"]

    def _read_folders(self, dates: set[str]) -> DataFrame:
        if not dates:
            return create_empty_dataframe(self.spark, self.schema)
        reader = create_strict_reader(self.spark, self.schema, self.file_format)
        partition_paths = [
            f"{self.path}/{_PARTITION_PREFIX}{date}" for date in sorted(dates)
        ]
        # By default, Spark would launch one listing task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with default_settings(self.spark, listing_conf):
            df = reader.load(partition_paths, basePath=self.path)
        return df.select(*column_names(self.schema))

    def _days_among(self, names: list[str]) -> list[str]:
        if unexpected_names := [
            name
            for name in _exclude_hidden(names)
            if not name.startswith(_PARTITION_PREFIX)
        ]:
            raise ValueError(
                f"{self.path} is not a table stored by day: it holds {unexpected_names[0]}"
            )
        return [name.removeprefix(_PARTITION_PREFIX) for name in _exclude_hidden(names)]


def is_partitioned_by_date(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains date partitions and no other non-hidden entries."""
    names = _exclude_hidden(files.list_child_names(spark, path))
    return bool(names) and all(name.startswith(_PARTITION_PREFIX) for name in names)


def validate_stream_sink_path(spark: SparkSession, path: str) -> None:
    """Reject a path containing batch output, which a streaming sink's metadata log would hide."""
    names = files.list_child_names(spark, path)
    if _exclude_hidden(names) and _STREAM_METADATA_DIR not in names:
        raise PermissionError(
            f"{path} holds rows of batch jobs; give the stream another folder"
        )


def _estimate_unshuffled_files(df: DataFrame) -> tuple[int, float]:
    """Estimate the maximum files per task and mean rows per file for a write without a shuffle."""
    task_dates_df = df.select(F.spark_partition_id().alias("task"), "event_date")
    row_counts_df = task_dates_df.groupBy("task", "event_date").count()
    task_stats_df = row_counts_df.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    mean_rows = safe_divide(F.sum("rows"), F.sum("files"))
    return tuple(
        task_stats_df.agg(zero_fill(F.max("files")), zero_fill(mean_rows)).first()
    )


def _exclude_hidden(names: list[str]) -> list[str]:
    return [name for name in names if name[0] not in "._"]
