"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_executed_plan
from tillwork import inputs
from tillwork.journeys.queries import landing_page_conversion
from tillwork.marts.kpis import daily_metrics
from tillwork.marts.queries import product_totals
from tillwork.models.queries import product_recommendations
from tillwork.products.queries import weekly_category_leaders
from tillwork.registry import all_queries

ANALYSIS_PACKAGES = (
    "customers",
    "journeys",
    "models",
    "products",
    "quality",
    "sketches",
    "trends",
)

# These queries may use a single-partition window because it only processes one row per day,
# month or magnitude bucket, regardless of input size.
BOUNDED_WINDOW_QUERIES = {
    "buyer_growth_accounting",
    "check_daily_row_counts",
    "heavy_visitors",
    "load_freshness",
    "missing_day_ranges",
    "plan_load_requests",
    "rolling_active_users",
    "time_to_second_purchase",
}

CHECKED_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.split(".")[1] in ANALYSIS_PACKAGES
    or name in ("refresh_reports", "ingest_json_feed")
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_no_cross_join_python_udf_or_single_partition_window(
    spark, messy_dir, monkeypatch, name
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write_plan)
    plans.append(get_physical_plan(CHECKED_QUERIES[name](spark, messy_dir)))
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
        )
        if name not in BOUNDED_WINDOW_QUERIES:
            assert not re.search(
                r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
            )


def test_daily_mart_uses_single_scan_with_filter_pushdown_and_no_join(
    spark, sample_dir
):
    plan = get_physical_plan(
        daily_metrics(inputs.read_cleaned_events(spark, sample_dir))
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "PushedFilters: [In(event_name, [purchase,session_start])]" in plan


def test_scans_prune_unused_nested_fields(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    products_plan = get_physical_plan(product_totals(spark, sample_dir))
    assert (
        "EqualTo(event_name,purchase)" in products_plan
        and "event_params" not in products_plan
    )
    assert "GreaterThanOrEqual(event_date,20201101)" in products_plan
    pages_plan = get_physical_plan(landing_page_conversion(spark, sample_dir))
    assert (
        "ecommerce:struct<purchase_revenue:double>" in pages_plan
        and "items" not in pages_plan
    )


@pytest.mark.parametrize("query", [weekly_category_leaders, product_recommendations])
def test_top_n_queries_apply_group_limit_before_shuffle(spark, messy_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, messy_dir))
    )
