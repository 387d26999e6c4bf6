"""Boundary tests for each query, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.support import (
    LOADED_AT,
    assert_rows,
    make_event,
    make_df,
    item,
    param,
    write_tables,
)
from tillwork.functions.days import HOUR, MINUTE, format_date_string
from tillwork.journeys.paths import session_paths
from tillwork.registry import all_queries

MONDAY = date(2021, 1, 4)
TICK = timedelta(microseconds=1)


def on(offset):
    return MONDAY + timedelta(days=offset)


def day(offset):
    return format_date_string(on(offset))


def utc_timestamp(offset, hour):
    return datetime(2021, 1, 4, hour, tzinfo=timezone.utc) + timedelta(days=offset)


def row(name="purchase", user="A", moment=1, offset=0, revenue=None, **overrides):
    """Build a landing table row dated ``offset`` days after ``MONDAY``."""
    key = {"event_date": day(offset), "event_timestamp": moment, "event_name": name}
    attributes = {
        "user_pseudo_id": user,
        "purchase_revenue": revenue,
        "ingested_at": LOADED_AT,
    }
    return key | attributes | overrides


def lines(name, *items, user="A", moment=1, offset=0, **overrides):
    """Build a source event with the given line items."""
    return make_event(day(offset), moment, name, user, items=list(items), **overrides)


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the query matching the test name and compares the given columns."""
    query = all_queries()[request.node.name.removeprefix("test_")]

    def assert_query_result(columns, expected, raw=(), source=(), **tables):
        data_dir = write_tables(tmp_path, raw_events=raw, shop_events=source, **tables)
        assert_rows(query(spark, data_dir).select(columns.split()), expected)

    return assert_query_result


def test_plan_load_requests(check):
    bounds = [(day(0), day(2)), (day(1), day(0)), ("20210229", None), (None, None)]
    check(
        "*",
        [
            (0, "ok", 3, 1, 1, 1, 2),
            (1, "empty", 0, 0, 0, 0, 0),
            (2, "invalid", *[None] * 5),
            (3, "ok", 92, 1, 1, 90, 2),
        ],
        raw=[row()],
        source=[lines("login", offset=n) for n in (0, 1, 1)],
        load_requests=[(n, LOADED_AT, *pair) for n, pair in enumerate(bounds)],
    )


def test_missing_day_ranges(check):
    expected = [(date(2020, 12, 31), on(-1), 4), (on(2), date(2021, 1, 31), 26)]
    check("*", expected, raw=[row(offset=n) for n in (-5, 0, 1, 40)])


def test_check_not_null(spark, tmp_path):
    raw = [
        row(None, country=country) for country in (None, "", "(not set)", " (not set)")
    ]
    result = all_queries()["check_not_null"](
        spark, write_tables(tmp_path, raw_events=raw)
    )
    assert result.count() == 10
    assert_rows(
        result.filter("column_name = 'country'"), [(None, "country", 4, 1, 2, False)]
    )


def test_check_unique_events(check):
    reloaded_at = LOADED_AT + TICK
    raw = [
        row(user=None),
        row(user=None, ingested_at=reloaded_at),
        row(),
        row(revenue=1),
        row(user="B"),
    ]
    columns = "user_pseudo_id row_count load_count variant_count most_in_one_load"
    check(columns, [(None, 2, 2, 1, 1), ("A", 2, 1, 2, 2)], raw)


def test_check_daily_row_counts(spark, tmp_path):
    row_counts = {0: 4, 7: 2, 14: 3, 21: 5, 28: 2, 36: 9}
    raw = [
        row(offset=offset)
        for offset, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    result = all_queries()["check_daily_row_counts"](
        spark, write_tables(tmp_path, raw_events=raw)
    )
    outcomes = [
        (None, "ok"),
        (4.0, "ok"),
        (2.0, "ok"),
        (3.0, "high"),
        (5.0, "low"),
        (None, "ok"),
    ]
    assert_rows(
        result.filter("status != 'empty'").select("event_date", "baseline", "status"),
        [(on(offset), *outcome) for offset, outcome in zip(row_counts, outcomes)],
    )


def test_reconcile_source_and_raw(check):
    source = [lines("login", user=None, offset=n) for n in (0, 0, 0, 1, 2)]
    raw = [row("login", None, offset=n) for n in (0, 1, 3)] + [row("Login", None)]
    expected = [
        (2, 1, "differs"),
        (0, 0, "equal"),
        (1, 0, "not_loaded"),
        (0, 1, "not_in_source"),
    ]
    columns = "event_date missing_rows surplus_rows status"
    check(
        columns, [(day(n), *values) for n, values in enumerate(expected)], raw, source
    )


def test_load_freshness(check):
    load_times = {
        0: utc_timestamp(1, 6) - TICK,
        1: utc_timestamp(2, 6),
        2: utc_timestamp(3, 8),
    }
    load_times |= {3: utc_timestamp(4, 8) + TICK, 5: utc_timestamp(6, 9) - TICK}
    statuses = ["early", "on_time", "on_time", "late", "missing", "late"]
    check(
        "event_date status seconds_late",
        zip(map(on, range(6)), statuses, [0, 0, 0, 0, None, 3599]),
        [row(offset=offset, ingested_at=ts) for offset, ts in load_times.items()]
        + [row()],
    )


def test_arrival_delay_profile(check):
    load_micros = int(utc_timestamp(1, 6).timestamp()) * 10**6
    delays = [-1, 24 * HOUR, 48 * HOUR, 48 * HOUR + 1]
    source = [
        lines("login", moment=load_micros - delay, arrived_at=utc_timestamp(1, 6))
        for delay in delays
    ]
    source += [
        lines("purchase", moment=None, revenue=7, arrived_at=utc_timestamp(1, 6) + TICK)
    ]
    check(
        "*", [(MONDAY, 5, delays[1], delays[3], delays[3], 2, 1, 1, 7.0)], source=source
    )


def test_event_param_catalog(check):
    params = [param("k", "🙂é"), param("k", "🙂é"), None, param("k", 1)]
    source = [
        lines(None, params=params),
        lines(None, offset=2, params=[param("k", "")]),
    ]
    check("*", [(None, "k", 4, 2, 1, 3, 1, 2, 2, on(0), on(2))], source=source)


def test_purchase_item_lines(check):
    items = [
        item(None, 0, None),
        item("a", 0, "(not set)"),
        item("a", 0),
        item("", 1, "", " "),
    ]
    expected = [(1, "no_id"), (2, "no_name"), (3, "no_revenue"), (4, None)]
    source = [lines(name, *items) for name in ("purchase", "refund")]
    check("line_no reject_reason", expected, source=source)


def test_audit_transaction_ids(check):
    second_event_keys = {
        "shared": ("B", 1),
        "refired": ("A", 2),
        "repeated": (None, 2),
        "": ("B", 1),
    }
    raw = [
        row(revenue=5, transaction_id=txn_id)
        for txn_id in [*second_event_keys, "single"]
    ]
    raw += [
        row("purchase", *key, 0, 2, transaction_id=txn_id)
        for txn_id, key in second_event_keys.items()
    ]
    check(
        "transaction_id verdict excess_revenue",
        [(txn_id, txn_id, 2.0) for txn_id in second_event_keys if txn_id],
        raw,
    )


def test_reconcile_order_items(check):
    source = [
        lines("purchase", item("a", 6), item(None, 4), revenue=r)
        for r in (10.01, 10.010001)
    ]
    source += [lines("purchase", revenue=3)]
    check("*", [(MONDAY, 3, 23.020001, 12.0, 8.0, 3.020001, 1, 1)], source=source)


def test_match_refunds(check):
    refunds = {"a": 9.99, "b": 10.01, "c": 9.989999, "d": 10.010001, "e": 1}
    source = [
        lines("purchase", revenue=10, transaction=txn_id, offset=1) for txn_id in "abcd"
    ]
    source += [
        lines("refund", refund=amount, transaction=txn_id)
        for txn_id, amount in refunds.items()
    ] * 2
    statuses = ["full", "full", "partial", "excess", "orphan"]
    expected = zip(refunds, [1] * 5, [-1, -1, -1, -1, None], statuses)
    check("transaction_id refund_count days_to_refund status", expected, source=source)


def test_order_facts(check):
    raw = [
        row(offset=3, revenue=2, transaction_id="(not set)"),
        row(offset=2, transaction_id="t"),
    ]
    raw += [row(moment=5 * HOUR, offset=1), row(moment=None)]
    columns = (
        "order_date row_count revenue transaction_id order_number days_since_previous"
    )
    check(columns, [(on(2), 2, 2.0, "t", 1, None), (on(1), 1, 0.0, None, 2, -1)], raw)


def test_customer_lifetime_summary(check):
    raw = [
        row("login"),
        row(moment=None, offset=2, revenue=5, refund_value=1),
        row("login", "B"),
    ]
    raw += [row("refund", offset=3, refund_value=2), row("session_start", offset=1)]
    check("*", [("A", on(0), on(2), on(2), 2, 1, 0, 0, 5.0, 4.0)], raw)


def test_rfm_scores(check):
    spend_by_user = {"A": [0.1, 0.2], "B": [0.3], "C": [0.3], "D": [0.300001], "E": [0]}
    raw = [
        row(user=user, revenue=amount)
        for user, amounts in spend_by_user.items()
        for amount in amounts
    ]
    raw += [row(user="E", moment=2, offset=1), row("login", None, offset=4)]
    expected = [
        *((user, 4, 1, 1, 2) for user in "ABC"),
        ("D", 4, 1, 1, 5),
        ("E", 3, 5, 5, 1),
    ]
    check("user_pseudo_id recency_days r_score f_score m_score", expected, raw)


def test_cohort_retention(check):
    raw = [row(offset=6, revenue=2), row(user="B"), row(offset=7, revenue=4)]
    raw += [row("login", offset=14)]
    weeks = [
        (0, 2, 2, 100.0, 2.0, 1.0),
        (1, 2, 1, 50.0, 4.0, 3.0),
        (2, 2, 0, 0.0, 0.0, 3.0),
    ]
    check("*", [(MONDAY, *week) for week in weeks], raw)


def test_buyer_growth_accounting(check):
    raw = [row(offset=n) for n in (-4, -3, 56)] + [row(user="B", offset=-4)]
    months = [date(2020, 12, 1), *(date(2021, month, 1) for month in (1, 2, 3))]
    counts = [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (1, 0, 0, 1, 0)]
    check("*", [(month, *values) for month, values in zip(months, counts)], raw)


def test_time_to_second_purchase(check):
    purchase_days = {"A": [0, 0, 2, 3], "B": [3], "C": [0, 5], "D": [0]}
    raw = [
        row(user=user, offset=n)
        for user, offsets in purchase_days.items()
        for n in offsets
    ]
    check("*", [(2, 4, 1, 1, 0.75), (5, 2, 1, 1, 0.375)], raw)


def test_heavy_visitors(check):
    raw = [row(user=str(n)) for n in range(98)] + [row(user="at the threshold")] * 2
    raw += [
        row(user="robot", moment=ts, revenue=1) for ts in (-1, 0, MINUTE - 1, MINUTE)
    ]
    check("*", [("robot", 4, 4 / 105, 1, 2, 0, 4.0)], [*raw, row(user=None)])


def test_stitch_visitor_identities(check):
    logins = [("C", "x"), ("B", "x"), ("B", "y"), ("A", "y"), ("x", ""), ("D", "")]
    source = [
        lines("login", user=user, params=[param("account_id", account)])
        for user, account in logins
    ]
    expected = [(user, "A", 3, MONDAY) for user in "ABC"] + [
        (user, user, 1, None) for user in "Dx"
    ]
    check("*", expected, source=[*source, lines("purchase", user="C")])


def test_session_facts(check):
    touchpoints = [(None, "a"), (3, None), (5, "c"), (5, "b")]
    raw = [
        row(moment=ts, revenue=1, session_id=1, traffic_medium=medium)
        for ts, medium in touchpoints
    ]
    check("*", [("A", 1, MONDAY, 4, 0, 2, False, False, 2, 4.0, "b")], [*raw, row()])


def test_sessionize_by_gap(check):
    timestamps = [-1, 30 * MINUTE - 1, 30 * MINUTE - 1, HOUR, None]
    expected = [(1, -1, 30 * MINUTE - 1, 3), (2, HOUR, HOUR, 1)]
    raw = [row(moment=ts) for ts in timestamps]
    check("visit_no start_micros end_micros event_count", expected, raw)


def test_purchase_funnel(check):
    event_names = {
        "v": "view_item",
        "a": "add_to_cart",
        "b": "begin_checkout",
        "p": "purchase",
    }
    sessions = ["v1 a1 b1 p1", "a1 v2 b3 p4", "v1 b2 a3 p4", "v1 b1 a2 p3 b4"]
    sessions += ["a0 v1 a2 b3 p4 a5 b6"]
    raw = [
        row(event_names[step[0]], moment=int(step[1]), offset=n, session_id=n)
        for n, steps in enumerate(sessions)
        for step in steps.split()
    ]
    steps_reached = [
        (1, 1, 1, 1),
        (1, 0, 0, 0),
        (1, 1, 0, 0),
        (1, 1, 1, 0),
        (1, 1, 1, 1),
    ]
    check("*", [(on(n), 1, *steps) for n, steps in enumerate(steps_reached)], raw)


def test_session_paths(check):
    steps = [
        ("purchase", 1),
        ("page_view", 1),
        ("purchase", 9 * HOUR),
        ("page_view", 10 * HOUR),
    ]
    raw = [row(name, moment=ts, session_id=1) for name, ts in [*steps, ("login", 2)]]
    raw += [row(session_id=2), row(session_id=3)]
    expected = [
        ("purchase", 1, 2, 2 / 3, 1),
        ("page_view>purchase>page_view", 3, 1, 1 / 3, 2),
    ]
    check("*", expected, raw)


@pytest.mark.parametrize("repeats", [1, 200])
def test_session_paths_ignore_duplicates_and_null_keys(spark, repeats):
    schema = "user_pseudo_id STRING, session_id BIGINT, event_timestamp BIGINT, event_name STRING"
    views = [("", 1, n * MINUTE, "page_view") for n in range(-20, 20)]
    boundary_rows = [
        ("", 1, 5 * MINUTE, "purchase"),
        ("", 1, 10 * MINUTE - 1, "view_item"),
    ]
    burst = [("B", 1, ts, "view_item") for ts in range(50)]
    null_key_rows = [
        (None, 1, 0, "purchase"),
        ("B", None, 0, "purchase"),
        ("B", 1, None, "purchase"),
    ]
    rows = [
        *views,
        *burst,
        *[*boundary_rows, *null_key_rows, ("B", 1, 0, None)] * (1 + repeats),
    ]
    path = "page_view>purchase>page_view>view_item>page_view"
    expected = [(path, 5, 1, 0.5, 1), ("view_item", 1, 1, 0.5, 1)]
    assert_rows(session_paths(make_df(spark, rows, schema)), expected)
    assert_rows(session_paths(make_df(spark, null_key_rows, schema)), [])


def test_revenue_attribution(check):
    touchpoints = [(-1, "too early"), (0, "z"), (720 * HOUR, "b")] + [
        (720 * HOUR, None)
    ] * 2
    raw = [
        row("session_start", moment=ts, traffic_medium=medium)
        for ts, medium in touchpoints
    ]
    raw += [row(moment=720 * HOUR, revenue=9), row(moment=721 * HOUR, revenue=1)]
    attributions = [
        ("z", 9.0, 0.0, 3.0),
        ("(not set)", 0.0, 0.0, 3.0),
        ("b", 0.0, 9.0, 3.0),
    ]
    columns = "traffic_medium first_touch_revenue last_touch_revenue linear_revenue"
    check(columns, [*attributions, ("(unattributed)", 1.0, 1.0, 1.0)], raw)


def test_landing_page_conversion(check):
    views = [(None, "/0"), (1, "/b"), (1, "/a#x?y"), (2, "/1")]
    source = [
        lines("page_view", moment=ts, session=1, params=[param("page_location", page)])
        for ts, page in views
    ]
    source += [
        lines("purchase", session=1, revenue=3, params=[param("session_engaged", 1)])
    ]
    check("*", [("/a", 1, 0, 1, 3.0)], source=source)


def test_search_term_conversion(check):
    searches = [
        ("Mug ", "A", 1, 5),
        ("mug", "A", 1, 5),
        ("mug", "A", 2, 6),
        ("mug", None, 1, 5),
    ]
    source = [
        make_event(
            day(0),
            ts,
            "view_search_results",
            user,
            session,
            params=[param("search_term", term)],
        )
        for term, user, session, ts in [*searches, ("cap", "A", None, None)]
    ]
    source += [
        lines("purchase", user=u, moment=5, session=s)
        for u in ("A", None)
        for s in (1, 2)
    ]
    check("*", [("mug", 3, 2, 1, 50.0), ("cap", 1, 0, 0, None)], source=source)


def test_experiment_results(check):
    exposures = [("A", "x_a"), ("B", "x_b"), ("C", "x_a"), ("C", "x_b")]
    source = [
        lines("login", user=u, moment=5, params=[param("experiment", v)])
        for u, v in exposures
    ]
    source += [lines("purchase", moment=4), lines("purchase", user="B", moment=5)]
    expected = [("x_a", 1, 0, None), ("x_b", 1, 1, 2**0.5), (None, 1, 0, None)]
    check("variant users buyers z_score", expected, source=source)


def test_experiment_lift(check):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    exposures = [("A", 2), ("B", 1), ("C", 1), ("C", 2), ("C", 3), ("B", 9)]
    check(
        "variant_id users buyers lift_points z_score",
        [(1, 1, 1, 100.0, 2**0.5), (2, 1, 0, None, None), (3, 1, 0, None, None)],
        source=[lines("purchase", moment=-1), lines("purchase", user="B", moment=0)],
        experiment_variants=[
            (1, "x", "a", False),
            (2, "x", "b", True),
            (3, "X", "a", False),
        ],
        experiment_exposures=[
            (n, *exposure, epoch) for n, exposure in enumerate(exposures)
        ],
    )


def test_weekly_category_leaders(check):
    items = [
        item(item_id, revenue) for item_id, revenue in zip("abcde", (3, 3, 1.5, 1.5, 1))
    ]
    expected = [("a", 1, 30.0), ("b", 1, 30.0), ("c", 3, 15.0), ("d", 3, 15.0)]
    check(
        "item_id revenue_rank share_pct", expected, source=[lines("purchase", *items)]
    )


def test_product_abc_classes(check):
    items = [
        item(item_id, revenue)
        for item_id, revenue in zip("abcde", (80, 7.5, 7.5, 3, 2))
    ]
    expected = zip("abcde", (0.8, 0.95, 0.95, 0.98, 1.0), "ABBCC")
    check(
        "item_id running_share abc_class", expected, source=[lines("purchase", *items)]
    )


def test_product_conversion(check):
    delays = {"A": 0, "B": 168 * HOUR, "C": 168 * HOUR + 1, "D": -1}
    source = [lines("view_item", item("a"), user=user, moment=5) for user in delays]
    source += [
        lines("purchase", item("a"), user=user, moment=5 + delay)
        for user, delay in delays.items()
    ]
    check("*", [("a", 4, 0, 4, 2, 50.0)], source=source)


def test_cart_abandonment(check):
    source = [lines("add_to_cart", item("a", price=9), item("b"))]
    source += [lines("purchase", item("a"), item("b"))]
    source += [
        lines("add_to_cart", item("a", price=price), moment=2) for price in (None, 2, 3)
    ]
    check("*", [("A", "a", 2, 2, 3.0, True)], source=source)


def test_product_price_history(check):
    prices_by_day = {0: [2, 3], 4: [2, 0, 0], 5: [3, 3, 2], 6: [2]}
    source = [
        lines(None, *(item("a", price=p) for p in prices), offset=n)
        for n, prices in prices_by_day.items()
    ]
    periods = [(on(0), on(5), 2.0, 2), (on(5), on(6), 3.0, 1), (on(6), None, 2.0, 1)]
    check("valid_from valid_to price days_observed", periods, source=source)


def test_product_dimension(check):
    observations = [
        (0, "Old", "b"),
        (0, "Old", "a"),
        (1, "z", ""),
        (1, "New", ""),
        (2, "(not set)", ""),
    ]
    source = [
        lines(None, item("a", 1, name, category), offset=n)
        for n, name, category in observations
    ]
    check("*", [("a", "New", "a", 3, 2, on(0), on(2))], source=source)


def test_basket_pairs(check):
    baskets = [(1, "aab"), (2, "a"), (2, "b"), (3, "ac"), (4, "c"), (None, "ac")]
    source = [
        lines("purchase", *map(item, item_ids), moment=ts) for ts, item_ids in baskets
    ]
    check("*", [("a", "b", 2, 3, 2, 2 / 3, 1.0, 4 / 3)], source=source)


def test_frequent_item_sets(check):
    baskets = ["abc"] * 5 + ["ad"] * 4 + ["d"]
    source = [
        lines("purchase", *map(item, item_ids), moment=n)
        for n, item_ids in enumerate(baskets)
    ]
    counts = {"a": 9, "b": 5, "c": 5, "d": 5, "ab": 5, "ac": 5, "bc": 5, "abc": 5}
    check(
        "*",
        [([*item_ids], len(item_ids), n, n / 10) for item_ids, n in counts.items()],
        source=source,
    )


def test_monthly_channel_metrics(check):
    raw = [row(revenue=4e-7)] * 1000 + [row(offset=-4, traffic_medium="cpc")]
    expected = [
        (date(2020, 12, 1), 0.0, 1, 1, None),
        (date(2021, 1, 1), 0.0004, 1, 0, None),
    ]
    check(
        "month_start gross_revenue total_orders new_customers conversion_rate_pct",
        expected,
        raw,
    )


def test_segment_kpi_cube(spark, tmp_path):
    raw = [row(revenue=1, country=country) for country in ("x", None)]
    result = all_queries()["segment_kpi_cube"](
        spark, write_tables(tmp_path, raw_events=raw)
    )
    assert result.count() == 12
    cells = result.select("rolled_up", "country", "visitors", "gross_revenue")
    expected = [(5, "x", 1, 1.0), (5, None, 1, 1.0), (7, None, 1, 2.0)]
    assert_rows(cells.filter("rolled_up IN (5, 7)"), expected)


def test_rolling_active_users(check):
    expected = [
        (on(n), int(n < 1), int(n < 7), int(n < 28), 2.0 * (n < 28)) for n in range(29)
    ]
    raw = [row(revenue=2), row(user=None, offset=28)]
    check("event_date users_1d users_7d users_28d revenue_28d", expected, raw)


def test_weekly_country_growth(check):
    raw = [row(offset=6, revenue=4), row(offset=7, revenue=-2), row("login", offset=14)]
    weeks = [(4.0, None, None, 4.0, 100.0), (-2.0, 4.0, -150.0, 2.0, None)]
    weeks += [(0.0, -2.0, None, 2.0, None)]
    check("*", [(None, on(7 * n), *week) for n, week in enumerate(weeks)], raw)


def test_revenue_anomalies(check):
    last_day_revenues = {"a": 13, "b": 13.000001, "c": 7, "d": 6.999999}
    raw = [
        row(offset=n, revenue=revenue, device_category=device)
        for device, last_revenue in last_day_revenues.items()
        for n, revenue in enumerate([9, 11] * 14 + [last_revenue])
    ]
    flags = zip("abcd", [10.0] * 4, [1.0] * 4, ["normal", "spike", "normal", "drop"])
    expected = [*flags, (None, 0.0, 0.0, "normal")]
    check(
        "device_category usual_revenue spread flag",
        expected,
        [*raw, row(offset=28, revenue=99)],
    )
