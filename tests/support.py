"""Test data builders and assertion helpers."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwork import schemas
from tillwork.operators.events import flatten_events, stage_events
from tillwork.registry import expand_sql

TABLE_SCHEMAS = {
    "shop_events": schemas.SHOP_EVENTS_SCHEMA,
    "raw_events": schemas.RAW_EVENTS_SCHEMA,
    "event_feed": schemas.EVENT_FEED_SCHEMA,
    "load_requests": schemas.LOAD_REQUESTS_SCHEMA,
    "experiment_variants": schemas.VARIANTS_SCHEMA,
    "experiment_exposures": schemas.EXPOSURES_SCHEMA,
}

LOADED_AT = datetime(2021, 2, 1, 6, tzinfo=timezone.utc)


def param(key, value):
    """Build an event parameter, storing the value in the field that matches its type."""
    value_field = "int_value" if isinstance(value, int) else "string_value"
    return {"key": key, "value": {value_field: value}}


def item(item_id, revenue=1.0, name="Mug", category="Home", price=1.0, quantity=1):
    return {
        "item_id": item_id,
        "item_name": name,
        "item_category": category,
        "price": price,
        "quantity": quantity,
        "item_revenue": revenue,
    }


def make_event(
    day, moment, name, user, session=None, revenue=None, refund=None, **overrides
):
    """Build a source event. ``transaction``, ``medium`` and ``params`` populate nested fields."""
    session_params = [] if session is None else [param("ga_session_id", session)]
    return {
        "event_date": day,
        "event_timestamp": moment,
        "event_name": name,
        "user_pseudo_id": user,
        "event_params": session_params + overrides.pop("params", []),
        "traffic_source": {"medium": overrides.pop("medium", None)},
        "ecommerce": {
            "transaction_id": overrides.pop("transaction", None),
            "purchase_revenue": revenue,
            "refund_value": refund,
        },
        "arrived_at": LOADED_AT,
        **overrides,
    }


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Missing fields default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, rows, schema=schemas.SHOP_EVENTS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_cleaned_events(spark, events):
    """Build a flattened, cleaned DataFrame from nested events."""
    return stage_events(flatten_events(make_df(spark, events), LOADED_AT))


def write_tables(data_dir, **rows):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir``, expanding any included library SQL."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(expand_sql(sql)).to_arrow_table()


def tuples(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(result, expected, tolerance=1e-9):
    """Assert that the rows match ``expected`` in any order, comparing floats within a tolerance."""
    actual = tuples(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(v, rel=1e-12, abs=tolerance)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_rows(result, tuples(expected))


def compute_exact_pagerank(nodes, edges):
    """Compute PageRank by solving its linear system directly."""
    index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[index[src], index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T, teleport
            ).tolist(),
        )
    )


def get_executed_plan(rows):
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled(spark):
    """Yield a counter that is populated on exit with metrics for the jobs run in the block.

    ``rows`` and ``bytes`` are shuffle write totals. ``memory`` is the peak execution memory used
    for sorts, joins and aggregations, in bytes, summed over all tasks.
    """
    sc, metrics = spark.sparkContext, Counter()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(memory=stage.peakExecutionMemory())


def _sort_key(row):
    exact_keys = [(value is None, 0 if _is_float(value) else value) for value in row]
    return exact_keys, [round(value, 7) for value in row if isinstance(value, float)]


def _is_float(value):
    return value is None or isinstance(value, float)
