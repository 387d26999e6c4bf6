"""Test that KPI change explanations identify injected root causes and match the weekly mart."""

from collections import Counter
from datetime import date, timedelta
from itertools import count, product

import pytest

from tests.support import make_cleaned_events, make_event, run_sql, tuples
from tillwork.trends import explain, queries


def make_two_weeks_of_events(get_second_week_orders):
    """Yield events for ten sessions per segment per week.

    Each segment has four orders in the first week. ``get_second_week_orders`` returns its
    order count for the second.
    """
    user_ids = count()
    for day, medium, device, country in product(
        ["20210104", "20210111"],
        ["cpc", "email"],
        ["mobile", "desktop"],
        ["North", "South", None],
    ):
        segment = {
            "medium": medium,
            "device": {"category": device},
            "geo": {"country": country},
        }
        order_count = (
            get_second_week_orders(medium, device, country) if day == "20210111" else 4
        )
        for n in range(10):
            user = str(next(user_ids))
            yield make_event(day, 1, "session_start", user, 1, **segment)
            if n < order_count:
                yield make_event(day, 2, "purchase", user, 1, 25, **segment)


def test_injected_causes_are_ranked_and_sum_to_total_change(spark):
    def get_second_week_orders(medium, device, country):
        if (device, country) == ("mobile", "South"):
            return 0
        return 3 if (medium, country) == ("email", None) else 4

    result = explain.explain_kpi_change(
        make_cleaned_events(spark, make_two_weeks_of_events(get_second_week_orders))
    )
    explanations = result.select(
        "metric", "explanation_no", "segment", "contribution", "share_of_change"
    )
    outage_segment = "device_category=mobile & country=South"
    drift_segment = "traffic_medium=email & country=(missing)"
    assert tuples(result.select("week_start_date").distinct()) == [(date(2021, 1, 11),)]
    assert tuples(explanations) == [
        (
            "conversion_rate_pct",
            1,
            outage_segment,
            pytest.approx(-800 / 120),
            pytest.approx(0.8),
        ),
        (
            "conversion_rate_pct",
            2,
            drift_segment,
            pytest.approx(-200 / 120),
            pytest.approx(0.2),
        ),
        ("gross_revenue", 1, outage_segment, pytest.approx(-200), pytest.approx(0.8)),
        ("gross_revenue", 2, drift_segment, pytest.approx(-50), pytest.approx(0.2)),
    ]


def test_unchanged_kpis_return_no_explanations(spark):
    assert (
        explain.explain_kpi_change(
            make_cleaned_events(spark, make_two_weeks_of_events(lambda *_: 4))
        ).collect()
        == []
    )


def test_full_outage_and_recovery_are_attributed_to_whole_shop(spark):
    recovery = [
        make_event("20210118", n, "purchase", str(n), 1, 30, medium=str(n))
        for n in range(3)
    ]
    result = explain.explain_kpi_change(
        make_cleaned_events(spark, [*make_two_weeks_of_events(lambda *_: 0), *recovery])
    )
    assert tuples(
        result.select("metric", "week_start_date", "segment", "contribution")
    ) == [
        (
            "conversion_rate_pct",
            date(2021, 1, 11),
            explain.WHOLE_SHOP,
            pytest.approx(-40),
        ),
        ("gross_revenue", date(2021, 1, 11), explain.WHOLE_SHOP, pytest.approx(-1200)),
        ("gross_revenue", date(2021, 1, 18), explain.WHOLE_SHOP, pytest.approx(90)),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_explained_changes_match_weekly_mart(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weekly_rows = run_sql(data_dir, "${weekly_metrics_iso}").to_pylist()
    mart = {row["week_start_date"]: row for row in weekly_rows}
    rows = queries.explain_kpi_change(spark, data_dir).collect()
    assert bool(rows) == bool(mart)
    contribution_totals = Counter()
    for row in rows:
        weeks = row.week_start_date - timedelta(weeks=1), row.week_start_date
        mart_values = [mart[week][row.metric] for week in weeks]
        assert [row.value_before, row.value_after] == pytest.approx(
            mart_values, abs=0.00501
        )
        if row.segment not in (explain.WHOLE_SHOP, explain.EVERYTHING_ELSE):
            assert row.share_of_change > row.share_of_base >= 0
        contribution_totals[row.week_start_date, row.metric] += row.contribution
    for (week, current_row), metric in product(
        mart.items(), ["gross_revenue", "conversion_rate_pct"]
    ):
        previous_value = mart.get(week - timedelta(weeks=1), {}).get(metric)
        if previous_value is not None and current_row[metric] is not None:
            assert contribution_totals[week, metric] == pytest.approx(
                current_row[metric] - previous_value, abs=0.0101
            )
