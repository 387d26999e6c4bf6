"""Temporary Spark session settings scoped to a single step."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of a block. Explicit user settings take precedence.

    Settings are reference-counted across threads and unset when the last block using them exits.
    """
    with _lock:
        managed_keys = [
            k
            for k in settings
            if _active_override_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _active_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _active_override_counts[spark, key] -= 1
                if not _active_override_counts[spark, key]:
                    del _active_override_counts[spark, key]
                    spark.conf.unset(key)
