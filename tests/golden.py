"""Golden dataset: 20 synthetic events covering every aggregation rule, and hand-computed marts."""

from datetime import date

from tests.support import make_event, item, param

_FIRST_ORDER_ITEMS = [
    item("sku1", 40, "Mug", "Home", 10, 4),
    item("sku2", 60, "Cap", None, 30, 2),
]
_ITEMS_WITH_MISSING_FIELDS = [
    item("sku2", 20, "Cap", "(not set)", 20, 1),
    item(None, 5, "Pen", "Office", 5, 1),
    item("sku9", 5, "(not set)", "Office", 5, 1),
    item("sku9", 5, None, "Office", 5, 1),
]
_TWO_MUGS = [item("sku1", 30, "Mug", "Home", 15, 2)]
_UNCATEGORIZED_ITEMS = [
    item("sku2", 10, "Cap", "UNCATEGORIZED Items", 10, 1),
    item("sku2", 10, "Cap", "", None, 1),
    item("sku1", 20, "Mug", "Sale", 20, 1),
]
_INVALID_REVENUE_ITEMS = [
    item("sku9", revenue, "Pen", "Office", 5, 1) for revenue in (0, None, -5)
]
_PLACEHOLDER_ID_ITEMS = [item("(not set)", 25, "Bag", "Bags", 25, None)]

EVENTS = [
    make_event(
        "20201228", 1, "session_start", "A", 1, params=[param("session_engaged", "1")]
    ),
    make_event(
        "20201228", 2, "session_start", "A", 1, params=[param("session_engaged", "0")]
    ),
    make_event(
        "20201228", 3, "session_start", "B", 1, params=[param("session_engaged", 1)]
    ),
    make_event("20201228", 4, "session_start", "C", 2),
    make_event("20201228", 5, "session_start", "C"),
    make_event(
        "20201228",
        6,
        "purchase",
        "A",
        1,
        100,
        transaction="T1",
        items=_FIRST_ORDER_ITEMS,
    ),
    make_event(
        "20201228",
        7,
        "purchase",
        "A",
        1,
        20,
        5,
        transaction="(not set)",
        items=_ITEMS_WITH_MISSING_FIELDS,
    ),
    make_event("20201230", 8, "session_start", "B", 3),
    make_event("20201230", 9, "refund", "A", refund=100, transaction="T1"),
    make_event(
        "20201231", 10, "purchase", "A", 4, 30, transaction="T2", items=_TWO_MUGS
    ),
    make_event(
        "20201231", 10, "purchase", "A", 4, 30, transaction="T2", items=_TWO_MUGS
    ),
    make_event("20210101", 12, "session_start", "B", 5),
    make_event(
        "20210101",
        13,
        "purchase",
        "B",
        5,
        40,
        transaction="T3",
        items=_UNCATEGORIZED_ITEMS,
    ),
    make_event("20210101", 14, "purchase", None, None, 10, transaction="T4"),
    make_event("20210104", 15, "session_start", "A", 6),
    make_event(
        "20210104",
        16,
        "purchase",
        "A",
        6,
        transaction="T5",
        items=_INVALID_REVENUE_ITEMS,
    ),
    make_event(
        "20210104",
        17,
        "purchase",
        "C",
        7,
        25,
        transaction="T6",
        items=_PLACEHOLDER_ID_ITEMS,
    ),
    make_event("20210111", 18, "session_start", "D", 8),
    make_event(
        "20210111",
        19,
        "view_item",
        "D",
        8,
        items=[item("sku1", 90, "Mug", "Home", 10, 9)],
    ),
    make_event(
        "20210201", 20, "purchase", "D", 9, 500, items=[item("sku1", 500, quantity=50)]
    ),
]

DAILY = [
    (date(2020, 12, 28), 120.0, 5.0, 115.0, 2, 60.0, 1, 1, 0, 3, 66.67),
    (date(2020, 12, 31), 60.0, 0.0, 60.0, 1, 60.0, 1, 0, 1, None, None),
    (date(2021, 1, 1), 50.0, 0.0, 50.0, 1, 50.0, 1, 1, 0, 1, 100.0),
    (date(2021, 1, 4), 25.0, 0.0, 25.0, 2, 12.5, 2, 1, 1, 1, 200.0),
]

_WEEK_53 = (date(2020, 12, 28), date(2021, 1, 3), 53)
_WEEK_1 = (date(2021, 1, 4), date(2021, 1, 10), 1)
_WEEK_2 = (date(2021, 1, 11), date(2021, 1, 17), 2)

WEEKLY = [
    (*_WEEK_53, 2020, 180.0, 5.0, 175.0, 3, 60.0, 2, 2, 0, 4, 75.0),
    (*_WEEK_53, 2021, 50.0, 0.0, 50.0, 1, 50.0, 2, 2, 0, 1, 100.0),
    (*_WEEK_1, 2021, 25.0, 0.0, 25.0, 2, 12.5, 2, 1, 1, 1, 200.0),
    (*_WEEK_2, 2021, 0.0, 0.0, 0.0, 0, None, None, None, None, 1, 0.0),
]

WEEKLY_ISO = [
    (*_WEEK_53, 2020, 230.0, 5.0, 225.0, 4, 57.5, 2, 2, 0, 5, 80.0),
    *WEEKLY[2:],
]

PRODUCTS = [
    ("sku1", "Mug", "Home", 100.0, 8, 3, 13.33, 1, 1),
    ("sku2", "Cap", "Uncategorized", 100.0, 5, 4, 20.0, 1, 2),
    ("(not set)", "Bag", "Bags", 25.0, None, 1, 25.0, 3, 4),
    ("sku1", "Mug", "Sale", 20.0, 1, 1, 20.0, 4, 3),
]
