"""Idempotent overwrite, append and upsert on plain Parquet, with bounded storage.

Each write has a version number and is committed only once complete. Rewriting a version produces
the same table, so a stream that uses its batch ID as the version gets exactly-once writes.

Versions use tiered compaction, like carries in a base-4 counter: every fourth version merges the
previous three, every sixteenth the previous fifteen, and so on. Each tier and digit maps to a
directory, which is reused only after it has been compacted into a higher tier. As a result, n
writes need O(log n) directories and rewrite each row O(log n) times.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.operators.joins import union_all
from tillwork.sources import files
from tillwork.sources.tables import column_names, create_empty_dataframe, read_table

_COMPACTION_FACTOR = 4
_MARKER_PREFIX = "_version-"


@dataclass(frozen=True)
class VersionedTable:
    """A table in which each version replaces the previous one."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, leaving the previous version intact. Versions start at 0."""
        if version > 0 and not self._holds(version - 1):
            raise ValueError(f"{self.path} has no version {version - 1} to build on")
        df.select(*column_names(self.schema)).write.parquet(
            self._folder(version), "overwrite"
        )
        files.create_marker(self.spark, self._marker(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. The table is empty before version 0."""
        version = self.latest_version() if version is None else version
        if version < 0:
            return create_empty_dataframe(self.spark, self.schema)
        if not self._holds(version):
            raise ValueError(f"{self.path} has no version {version}")
        return read_table(self.spark, self._folder(version), self.schema)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        versions = (
            int(name.removeprefix(_MARKER_PREFIX))
            for version_dir in files.list_child_names(self.spark, self.path)
            for name in files.list_child_names(self.spark, f"{self.path}/{version_dir}")
            if name.startswith(_MARKER_PREFIX)
        )
        return max(versions, default=-1)

    def _holds(self, version: int) -> bool:
        return files.exists(self.spark, self._marker(version))

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/{_MARKER_PREFIX}{version}"

    def _folder(self, version: int) -> str:
        return f"{self.path}/span-{_count_covered_writes(version)}-{(version + 1) // _count_covered_writes(version) % _COMPACTION_FACTOR}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose versions store only changes. Reads return the latest row per key.

    With no keys, the table is append-only.
    """

    versions: VersionedTable
    keys: tuple[str, ...]

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert ``changes_df`` as ``version``. Its keys must be unique."""
        versions_to_compact = _iter_covering_versions(
            version - 1, after=version - _count_covered_writes(version)
        )
        changes_df = changes_df.select(*column_names(self.versions.schema))
        self.versions.write(
            self._merged([changes_df, *map(self.versions.read, versions_to_compact)]),
            version,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest state, or that of the preceding ``version``; empty before version 0."""
        version = self.versions.latest_version() if version is None else version
        return self._merged(
            [
                self.versions.read(v)
                for v in [*_iter_covering_versions(version)] or [version]
            ]
        )

    def _merged(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        if not self.keys or len(dfs_newest_first) == 1:
            return union_all(dfs_newest_first)
        dfs_with_age = (
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy("_age")
        )
        return (
            union_all(dfs_with_age)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age")
        )


def _count_covered_writes(version: int) -> int:
    """Return the number of writes compacted into a version, including its own."""
    span = 1
    while (version + 1) % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    return span


def _iter_covering_versions(version: int, after: int = -1) -> Iterator[int]:
    """Yield the versions that cover all writes in ``(after, version]``, newest first."""
    while version > after:
        yield version
        version -= _count_covered_writes(version)
