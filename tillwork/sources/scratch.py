"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwork.sources import files

_scratch_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_dfs: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    scratch_dir = f"{_get_scratch_dir(spark).rstrip('/')}/tillwork-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to scratch storage and read it back.

    This truncates the lineage. Unlike a checkpoint, it also gives the optimizer accurate size
    statistics, so the result is broadcast only when it is known to be small.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _scratch_dir_by_df[materialized_df] = scratch_dir
    _scoped_dfs.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read afterwards."""
    for df in dfs:
        files.remove_owned_dir(df.sparkSession, _scratch_dir_by_df.pop(df))


def supersede(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then release the one it was computed from."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


@contextmanager
def releasing() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the DataFrames this thread materializes within the block when it exits.

    Yields a ``keep`` function that exempts a DataFrame and moves it to the enclosing scope, if any.
    """
    current_scope: list[DataFrame] = []
    parent_scope = _scoped_dfs.get([])

    def keep(df: DataFrame) -> DataFrame:
        current_scope.remove(df)
        parent_scope.append(df)
        return df

    token = _scoped_dfs.set(current_scope)
    try:
        yield keep
    finally:
        _scoped_dfs.reset(token)
        release(*(df for df in current_scope if df in _scratch_dir_by_df))


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
