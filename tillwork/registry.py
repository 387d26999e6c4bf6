"""Discover the library's queries and load their reference SQL.

A query is a function of ``(spark, data_dir)`` in a package's ``queries`` module. Its reference SQL
(DuckDB dialect) is stored next to that module in a file named after the function, and the tests
validate the query against it. In these files, ``${name}`` expands to the library's ``name.sql``.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = """
    customers journeys marts models operators plans products quality sketches sources streaming
    trends
""".split()


def all_queries() -> dict[str, Query]:
    """Return all queries over the shop's tables, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = importlib.import_module(f"tillwork.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def sql_for(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_sql(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the contents of ``name.sql``."""

    def resolve_include(match: re.Match) -> str:
        (path,) = Path(__file__).parent.rglob(f"{match[1]}.sql")
        return expand_sql(path.read_text(encoding="utf-8"))

    return re.sub(r"\$\{(\w+)\}", resolve_include, sql)
