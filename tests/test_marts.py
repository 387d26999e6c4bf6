"""Tests for mart aggregation and rounding rules against hand-calculated expected values."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.support import assert_rows, make_cleaned_events, make_event, make_df, tuples
from tillwork import inputs
from tillwork.functions.days import DEFAULT_RANGE
from tillwork.functions.numbers import floor_div, rounded_ratio
from tillwork.marts.kpis import daily_metrics, weekly_metrics
from tillwork.marts.products import top_products
from tillwork.plans import queries


@pytest.fixture
def events(spark):
    return make_cleaned_events(
        spark, [e for e in golden.EVENTS if e["event_date"] in DEFAULT_RANGE]
    )


def test_daily_mart(events):
    assert_rows(daily_metrics(events), golden.DAILY)


def test_weekly_mart_splits_week_at_year_boundary(events):
    assert_rows(weekly_metrics(events), golden.WEEKLY)


def test_iso_weekly_mart_does_not_split_week_at_year_boundary(events):
    assert_rows(weekly_metrics(events, "iso"), golden.WEEKLY_ISO)


def test_rejects_unknown_year_basis(events):
    with pytest.raises(ValueError, match="year_basis"):
        weekly_metrics(events, "fiscal")


def test_product_mart(spark):
    assert_rows(top_products(make_df(spark, golden.EVENTS)), golden.PRODUCTS)


def test_session_engaged_is_true_only_for_string_one(events):
    assert tuples(events.filter("session_engaged").select("event_timestamp")) == [(1,)]


def test_anonymous_purchase_counts_toward_revenue_but_not_orders(spark):
    (row,) = daily_metrics(
        make_cleaned_events(spark, [make_event("20210101", 1, "purchase", None, 1, 9)])
    ).collect()
    assert tuple(row)[1:] == (9.0, 0.0, 9.0, 0, None, 0, None, None, None, None)


def test_avg_order_value_uses_unrounded_daily_and_rounded_weekly_revenue(spark):
    events = make_cleaned_events(
        spark, [make_event("20210104", n, "purchase", "A", 1, 0.503) for n in (1, 2)]
    )
    assert daily_metrics(events).first().avg_order_value == 0.50
    assert weekly_metrics(events).first().avg_order_value == 0.51


def test_default_date_range_produces_92_days_and_15_weeks(spark):
    events = make_cleaned_events(
        spark,
        [make_event(day, int(day), "purchase", "A", 1, 1) for day in DEFAULT_RANGE],
    )
    marts = daily_metrics(events), weekly_metrics(events), weekly_metrics(events, "iso")
    assert [mart.count() for mart in marts] == [92, 15, 14]


def test_metrics_do_not_depend_on_partitioning(spark, messy_dir):
    events = inputs.read_cleaned_events(spark, messy_dir)
    assert tuples(daily_metrics(events)) == tuples(
        daily_metrics(events.repartition(13))
    )


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.daily_metrics, ["event_date"]),
        (queries.weekly_metrics, ["week_start_date", "year"]),
        (queries.top_products, ["revenue_rank"]),
    ],
)
def test_stored_marts_are_returned_sorted(spark, sample_dir, query, order):
    sort_keys = [
        [row[name] for name in order] for row in query(spark, sample_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    cases = [
        (14_999, 3),
        (15_000, 3),
        (-15_000, 3),
        (2_300_000_000, 160),
        (10**19 + 5_000, 1),
    ]
    cases += [
        (n * 5_000 * rng.randrange(-99, 99) + rng.randrange(-1, 2), n)
        for n in range(1, 400)
    ]

    def compute_expected_ratio(micros, count):
        cents = int(Fraction(abs(micros), count * 10_000) + Fraction(1, 2))
        return cents / 100 * (-1 if micros < 0 else 1)

    rows = [
        (Decimal(micros).scaleb(-6), count, compute_expected_ratio(micros, count))
        for micros, count in cases
    ]
    ratios_df = make_df(spark, rows, "amount DECIMAL(38,6), n BIGINT, expected DOUBLE")
    assert (
        ratios_df.filter(
            ~F.equal_null(rounded_ratio("amount", "n"), "expected")
        ).collect()
        == []
    )


def test_floor_division_is_exact_for_negative_and_large_values(spark):
    values = [-(2**63), -61, -60, -1, 0, 59, 60, 2**63 - 1]
    df = make_df(spark, [(value,) for value in values], "value BIGINT")
    assert_rows(
        df.select("value", floor_div("value", 60)), [(v, v // 60) for v in values]
    )
