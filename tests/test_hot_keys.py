"""Test that cost scales linearly for large baskets, event bursts and many traffic sources."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import make_event, get_executed_plan, make_df, item, shuffled, tuples
from tillwork import inputs
from tillwork.journeys.paths import purchase_funnel, session_paths
from tillwork.marts.kpis import daily_and_weekly_metrics, daily_metrics, weekly_metrics
from tillwork.operators.joins import repartition_with_adaptive_dedup
from tillwork.operators.ordered import event_time_window, running_sum
from tillwork.products.baskets import frequent_item_sets
from tillwork.sketches.audiences import channel_overlap
from tillwork.trends.segments import segment_kpi_cube


def test_large_basket_of_frequent_items_avoids_quadratic_shuffle(spark):
    products = [str(n) for n in range(3000)]
    baskets = [
        [*products, "hub"],
        *([product, "hub"] for product in products for _ in range(2)),
    ]
    rows = [
        make_event("20210101", ts, "purchase", "A", items=[*map(item, basket)])
        for ts, basket in enumerate(baskets)
    ]
    with shuffled(spark) as shuffle_metrics:
        item_sets = frequent_item_sets(
            make_df(spark, rows), min_orders=3, one_in=10_000
        )
        counts = tuples(item_sets.groupBy("set_size", "order_count").count())
    assert counts == [(1, 3, 3000), (1, 6001, 1), (2, 3, 3000)]
    assert shuffle_metrics["rows"] < 300_000


def test_channel_overlap_does_not_shuffle_sketches_per_source_pair(spark):
    events = spark.range(100_000).selectExpr(
        "string(id % 100) AS traffic_source", "string(id DIV 2) AS user_pseudo_id"
    )
    with shuffled(spark) as shuffle_metrics:
        overlap_counts = tuples(
            channel_overlap(events).groupBy("shared_visitors").count()
        )
    assert overlap_counts == [(0, 4900), (1000, 50)]
    total_sketch_bytes = 100 * 1000 * 8
    assert shuffle_metrics["bytes"] < 8 * total_sketch_bytes


def test_funnel_and_paths_handle_event_burst_in_single_session(spark):
    steps = "array('view_item', 'add_to_cart', 'begin_checkout', 'purchase')"
    events = spark.range(2_000_000).selectExpr(
        "DATE '2021-01-01' AS event_date",
        "string(id < 0) AS user_pseudo_id",
        "1L AS session_id",
        "id AS event_timestamp",
        f"{steps}[int(id / 500000)] AS event_name",
    )
    assert purchase_funnel(events).first()[1:] == (1, 1, 1, 1, 1)
    assert (
        session_paths(events).first().path
        == "view_item>add_to_cart>begin_checkout>purchase"
    )


def test_session_paths_shuffle_events_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = spark.range(50_000).selectExpr(
        "string(id DIV 500) AS user_pseudo_id",
        "id DIV 500 AS session_id",
        "id % 500 AS event_timestamp",
        "if(id % 500 < 400, 'page_view', 'purchase') AS event_name",
    )
    with shuffled(spark) as shuffle_metrics:
        assert tuples(session_paths(events)) == [("page_view>purchase", 2, 100, 1.0, 1)]
    assert shuffle_metrics["rows"] < 51_000


def test_duplicate_rows_do_not_skew_partitions(spark):
    df = spark.range(50_000).selectExpr("if(id % 5 = 0, NULL, id) AS key")
    partition_ids = repartition_with_adaptive_dedup(df, F.col("key")).select(
        F.spark_partition_id().alias("task")
    )
    sizes = [size for _, size in tuples(partition_ids.groupBy("task").count())]
    assert sum(sizes) == 40_001 and max(sizes) < 1.2 * min(sizes)
    assert repartition_with_adaptive_dedup(df.limit(0), F.col("key")).count() == 0


def test_cube_partition_count_scales_with_event_count(spark):
    def get_partition_count(event_count):
        events = spark.range(event_count).selectExpr(
            "string(id % 1001) AS user_pseudo_id",
            "id % 3 AS session_id",
            "id AS event_timestamp",
            "'session_start' AS event_name",
            "0D AS purchase_revenue",
            *(f"string(id % 2) AS {name}" for name in "abcdef"),
        )
        cube = segment_kpi_cube(events, [*"abcdef"])
        counts = cube.groupBy("visitors", "total_sessions").count()
        assert counts.collect() == [(1001, 3003, 127)]
        partitioning_pattern = r"hashpartitioning\(user_pseudo_id[^)]*, (\d+)\)"
        return int(re.search(partitioning_pattern, get_executed_plan(counts))[1])

    event_count = 20_000 * spark.sparkContext.defaultParallelism
    assert get_partition_count(10 * event_count) > 5 * get_partition_count(event_count)


def test_sliced_window_shuffles_rows_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(50_000).selectExpr(
        "nullif(id % 2, 0) AS key", "id * 1e6 AS event_timestamp"
    )
    df = df.withColumn("event_timestamp", F.col("event_timestamp").cast("long"))
    with shuffled(spark) as shuffle_metrics:
        running_counts = event_time_window("key").with_preceding(
            df, earlier=running_sum(F.lit(1))
        )
        assert running_counts.agg(F.max("earlier")).first()[0] == 24_999
    assert 50_000 <= shuffle_metrics["rows"] < 51_000


def test_sliced_window_shuffles_no_carryover_for_first_slices(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(10_000).selectExpr("id AS key", "id AS event_timestamp")
    with shuffled(spark) as shuffle_metrics:
        running_counts = event_time_window("key").with_preceding(
            df, earlier=running_sum(F.lit(1))
        )
        assert tuples(running_counts) == [(n, n, 0) for n in range(10_000)]
    # Input rows are shuffled once; their partial aggregates once by slice and once by key.
    assert shuffle_metrics["rows"] <= 3 * 10_000


@pytest.mark.parametrize("year_basis", ["calendar", "iso"])
def test_daily_and_weekly_marts_share_one_large_shuffle(
    spark, large_dir, messy_dir, year_basis
):
    for data_dir in (messy_dir, large_dir):
        events = inputs.read_cleaned_events(spark, data_dir)
        with shuffled(spark) as separate_shuffle:
            expected = [
                tuples(daily_metrics(events)),
                tuples(weekly_metrics(events, year_basis)),
            ]
        with shuffled(spark) as combined_shuffle:
            assert [
                *map(tuples, daily_and_weekly_metrics(events, year_basis))
            ] == expected
    assert combined_shuffle["rows"] < 0.8 * separate_shuffle["rows"]
