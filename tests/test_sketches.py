"""Tests that sketch estimates match exact results within their error bounds."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, tuples
from tillwork.sketches import audiences, distributions, queries


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def near(expected, scale=None):
    return pytest.approx(
        expected, abs=max(2, 0.05 * (expected if scale is None else scale))
    )


def test_visitor_rollups(spark, data_dir):
    exact_rows = tuples(run_sql(data_dir, "${exact_visitor_rollups}"))
    expected = [
        (*row[:3], *(near(n) if n else 0 for n in row[3:])) for row in exact_rows
    ]
    assert tuples(queries.approx_visitor_rollups(spark, data_dir)) == expected


def test_channel_overlap(spark, data_dir):
    exact_rows = tuples(run_sql(data_dir, "${source_audiences}"))
    source_audiences = [(source, set(users)) for source, users in exact_rows]
    expected = [
        (name_a, name_b, near(len(a)), near(len(b)), near(len(a & b), len(a | b)))
        for (name_a, a), (name_b, b) in combinations(source_audiences, 2)
    ]
    assert tuples(queries.approx_channel_overlap(spark, data_dir)) == expected


def test_audience_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(900_000).selectExpr(
        "string(id % 700000) AS user_pseudo_id",
        "if(id < 500000, 'a', 'b') AS traffic_source",
        "date_add(DATE'2021-01-04', int(id % 3)) AS event_date",
        "'session_start' AS event_name",
        "id AS session_id",
    )
    expected_overlap = ("a", "b", near(500_000), near(400_000), near(200_000, 700_000))
    assert tuples(audiences.channel_overlap(events)) == [expected_overlap]
    sketches_df = audiences.daily_sketches(events)
    assert sketches_df.agg(F.max(F.length("visitors"))).first()[0] < 17_000
    weekly_rollup = (
        audiences.visitor_rollups(sketches_df).filter("grain = 'week'").first()
    )
    assert (weekly_rollup.visitors, weekly_rollup.session_count) == (
        near(700_000),
        near(900_000),
    )


def test_order_value_quantiles(spark, data_dir):
    values_by_month = dict(tuples(run_sql(data_dir, "${sorted_order_values}")))
    result = tuples(queries.approx_order_value_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (month, len(values)) for month, values in values_by_month.items()
    ]
    for month, order_count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(distributions.QUANTILES.values(), estimates):
            ranks = (
                n
                for n, value in enumerate(values_by_month[month], start=1)
                if value == estimate
            )
            assert any(
                abs(rank - quantile * order_count) <= 0.01 * order_count + 1
                for rank in ranks
            )


def assert_heavy_hitters(result_df, exact_rows):
    estimates = {(week, item): counts for week, item, *counts in tuples(result_df)}
    assert set(estimates) <= {
        (week, item) for week, item, views, n in exact_rows if views >= 0.008 * n
    }
    for week, item, views, week_views in exact_rows:
        if views >= 0.01 * week_views or (week, item) in estimates:
            assert estimates[week, item] == [
                pytest.approx(views, abs=0.002 * week_views),
                week_views,
            ]


def test_most_viewed_products(spark, data_dir):
    exact_rows = tuples(run_sql(data_dir, "${weekly_product_views}"))
    assert_heavy_hitters(
        queries.approx_most_viewed_products(spark, data_dir), exact_rows
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_id_expr = (
        "CASE WHEN id % 100 < 5 THEN id % 100 WHEN id % 200 = 7 THEN 7 ELSE id END"
    )
    views_df = spark.range(300_000).selectExpr(
        "'20210104' AS event_date",
        "'view_item' AS event_name",
        f"array(named_struct('item_id', string({item_id_expr}))) AS items",
    )
    result_df = distributions.most_viewed_products(views_df).drop("week_start_date")
    assert tuples(result_df) == [
        (str(n), pytest.approx(3000, abs=600), 300_000) for n in range(5)
    ]
