"""Generators for small random test tables with many edge cases. All data is synthetic.

Values are sampled from short lists and timestamps from a coarse grid, so that ties, duplicates,
nulls and boundary values, which are rare in real data, occur frequently.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from tests.support import item, param
from tillwork.functions.days import DAY, HOUR, MINUTE, format_date_string

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

EVENT_NAMES = [
    *[
        "session_start",
        "purchase",
        "view_item",
        "add_to_cart",
        "begin_checkout",
        "page_view",
    ]
    * 4,
    *[
        "add_payment_info",
        "view_item_list",
        "view_search_results",
        "refund",
        "refund",
        "login",
    ],
    *["Purchase", "purchase ", "", None],
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "(not set)",
    'say "hi", twice',
    "two\nlines",
    "dos\r\nline",
    "back\\slash\\",
    "=1+1",
    "#hash",
    " padded ",
    "ﬀ",
    "\U0001f33f",
]
CATEGORIES = [
    *["Home", "Home", "Toys"],
    *["Uncategorized", "UNCATEGORIZED items", "Uncategorized Items "],
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    -15.0,
    0.503,
    0.004999,
    1.005,
    9.99,
    10.0,
    10.01,
    10.02,
    12999012.99,
]
PAGES = ["/", "/?a=1#b", "/#x?y", "/Sale", "/sale", "?only", "/two\nlines?x"]
DATE_BOUNDS = [
    *[
        None,
        "20201220",
        "20201231",
        "20210105",
        "20200229",
        "00010101",
        "99991231",
        "20301231",
    ],
    *[
        "20210229",
        "20201301",
        "2020111",
        "202011011",
        "20201101\n",
        " 20201101",
        "",
        "2020-1-1",
    ],
    "２０２０１１０１",
]
# Experiments with one control, two controls, a control with no exposures, and a null name.
VARIANTS = [
    *[(0, "x", "a", False), (1, "x", "a", True), (2, "x", None, None)],
    *[(3, "X", "a", True), (4, "X", "b", True), (5, "X", "c", False)],
    *[
        (6, "y", "a", False),
        (99, "y", "b", True),
        (7, None, "a", True),
        (8, None, "b", False),
    ],
]


def tables(seed):
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    history = _random_events(rng, _random_days(rng, date(2020, 6, 20), 150, 40), 1200)
    source = _random_events(
        rng, _random_days(rng, date(2020, 10, 29), 98, 30) + _NEW_YEAR_DAYS, 1800
    )
    loaded_days = set(
        _random_days(rng, date(2020, 10, 29), 98, 40) + _NEW_YEAR_DAYS[1:]
    )
    ingested = history + [
        e for e in source if e["event_date"] in loaded_days and rng.random() < 0.9
    ]
    return {
        "shop_events": source,
        "raw_events": [
            _make_landing_row(rng, e) for e in ingested + rng.sample(ingested, 150)
        ],
        "event_feed": [
            _make_feed_line(rng, n, e) for n, e in enumerate(rng.sample(source, 300))
        ],
        "load_requests": [
            (
                n,
                EPOCH,
                rng.choice(DATE_BOUNDS[:8] + DATE_BOUNDS),
                rng.choice(DATE_BOUNDS[:8] + DATE_BOUNDS),
            )
            for n in range(150)
        ],
        "experiment_variants": VARIANTS,
        "experiment_exposures": [
            _make_exposure(rng, n, e) for n, e in enumerate(source[::2])
        ],
    }


_NEW_YEAR_DAYS = [
    "20201116",
    "20201115",
    "20201230",
    "20201231",
    "20210101",
    "20210107",
]


def _random_days(rng, start_date, span_days, count):
    return [
        format_date_string(start_date + timedelta(days=n))
        for n in rng.sample(range(span_days), count)
    ]


def _midnight_micros(day):
    return (datetime.strptime(day, "%Y%m%d").date() - EPOCH.date()).days * DAY


def _maybe_null(rng, value, null_rate=0.07):
    return None if rng.random() < null_rate else value


def _random_text(rng, *common_values):
    return rng.choice(common_values if rng.random() < 0.8 else EDGE_CASE_STRINGS)


def _random_events(rng, days, count):
    weights = [rng.choice([0.1, 1, 1, 8]) for _ in days]
    events = [_event(rng, day) for day in rng.choices(days, weights, k=count)]
    return events + rng.choices(events, k=count // 8)


def _event(rng, day):
    event_micros = (
        _midnight_micros(day)
        + rng.randrange(8) * 30 * MINUTE
        + rng.choice([0, 0, 0, 1, -1, MINUTE])
    )
    near_epoch_micros = rng.randrange(-2, 3) * 20 * MINUTE
    (event_micros,) = rng.choices(
        [event_micros, event_micros + 30 * DAY, near_epoch_micros], [30, 1, 1]
    )
    user_id = _random_text(
        rng, "shared", "shared", f"u{rng.randrange(6)}", f"{rng.randrange(400)}.5"
    )
    amount_fields = ("purchase_revenue", "refund_value", "tax_value", "shipping_value")
    arrival_micros = (
        _midnight_micros(day)
        + rng.choice([1, 24, 30, 48, 78]) * HOUR
        + rng.choice([0, 0, 1, -1])
    )
    return {
        "event_date": day,
        "event_timestamp": _maybe_null(rng, event_micros),
        "event_name": rng.choice(EVENT_NAMES),
        "user_pseudo_id": _maybe_null(rng, user_id),
        "event_params": _maybe_null(rng, _random_params(rng)),
        "traffic_source": _maybe_null(
            rng,
            {
                "source": _random_text(rng, "a", "b", "B"),
                "medium": _random_text(rng, "cpc", "email", "Email"),
            },
        ),
        "ecommerce": _maybe_null(
            rng,
            {
                "transaction_id": _random_text(rng, f"T{rng.randrange(120)}"),
                **{name: rng.choice(AMOUNTS) for name in amount_fields},
            },
        ),
        "device": _maybe_null(
            rng,
            {
                "category": _random_text(rng, "mobile", "desktop"),
                "operating_system": "X",
            },
        ),
        "geo": _maybe_null(rng, {"country": _random_text(rng, "Norland", "Südland")}),
        "items": _maybe_null(
            rng,
            [
                _maybe_null(rng, _random_item(rng))
                for _ in range(rng.choice([0, 1, 2, 3, 9]))
            ],
        ),
        "arrived_at": EPOCH + timedelta(microseconds=arrival_micros),
    }


def _random_params(rng):
    entries = [
        param("ga_session_id", rng.choice([1, 2, -3, rng.randrange(50), "4"])),
        param("session_engaged", rng.choice(["1", "0", "true", 1])),
        *(param("page_location", _random_text(rng, *PAGES)) for _ in range(2)),
        *(
            param("experiment", _random_text(rng, "x_a", "x_b", "y_a"))
            for _ in range(rng.randrange(4))
        ),
        param("search_term", _random_text(rng, "mug", "Mug ", "cap")),
        rng.choice([None, param(None, "nameless"), {"key": "bare", "value": None}]),
        *(
            param("account_id", _random_text(rng, f"{rng.randrange(400)}.5"))
            for _ in range(rng.choice([0] * 7 + [2] * 2))
        ),
    ]
    return rng.sample(entries, len(entries) - rng.randrange(2))


def _random_item(rng):
    return item(
        _random_text(rng, "007", "7", "p1", "p2", f"q{rng.randrange(40)}"),
        revenue=rng.choice(AMOUNTS),
        name=_random_text(rng, "Mug", "Big Mug", "Cap"),
        category=_random_text(rng, *CATEGORIES),
        price=rng.choice(AMOUNTS),
        quantity=rng.choice([None, None, 0, 1, 2, -1]),
    )


def _make_landing_row(rng, event):
    def get_param(key, value_field):
        entries = (p for p in event["event_params"] or [] if p and p["key"] == key)
        return next((p["value"].get(value_field) for p in entries), None)

    def get_field(struct, name):
        return (event[struct] or {}).get(name)

    day = event["event_date"]
    hour, offset_micros = random.Random(day).choice(
        [(29, 0), (30, -1), (30, 0), (32, 0), (32, 1), (60, 7)]
    )
    ingested_micros = (
        _midnight_micros(day)
        + (hour + rng.choice([0, 0, int(day) % 2 * 24])) * HOUR
        + offset_micros
    )
    return {
        **event,
        **(event["ecommerce"] or {}),
        "session_id": get_param("ga_session_id", "int_value"),
        "session_engaged": get_param("session_engaged", "string_value"),
        "traffic_source": get_field("traffic_source", "source"),
        "traffic_medium": get_field("traffic_source", "medium"),
        "device_category": get_field("device", "category"),
        "operating_system": get_field("device", "operating_system"),
        "country": get_field("geo", "country"),
        "ingested_at": EPOCH + timedelta(microseconds=ingested_micros),
    }


def _make_exposure(rng, exposure_id, event):
    exposure_micros = (event["event_timestamp"] or 0) + rng.choice([0, 0, 1, -1])
    exposed_at = _maybe_null(rng, EPOCH + timedelta(microseconds=exposure_micros))
    return (
        exposure_id,
        event["user_pseudo_id"],
        _maybe_null(rng, rng.randrange(10)),
        exposed_at,
    )


def _make_feed_line(rng, index, event):
    """Build a feed row with a JSON payload, deliberately corrupted about half the time."""
    corruptions = [
        {"event_date": rng.choice(DATE_BOUNDS[7:])},
        {"event_timestamp": rng.choice(["12", 1.5, 2.0, True, {}])},
        {
            "ecommerce": {
                "purchase_revenue": rng.choice(["9.5", "NaN", True, 7, 1e3, []])
            }
        },
        {"event_params": [param("session_engaged", "1")] * 2},
        {"event_params": [{"key": "ga_session_id", "value": {"int_value": "5"}}, 3]},
        {"items": rng.choice([[1, "two"], "none", {}]), "geo": "nowhere"},
        {"unknown": {"deep": [1, {"er": None}]}},
    ]
    fields = [
        *{**event, "arrived_at": None, **rng.choice(corruptions + [{}] * 7)}.items()
    ]
    text = json.dumps(
        dict(rng.sample(fields, len(fields))), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        "42",
        "null",
        f"[{text}]",
        text[:-1],
        text[:40],
        text + "x",
        text + text,
    ]
    payload = rng.choice(
        malformed + [text + "]", "{'a': 1}", "{}", f" {text}\n"] + [text] * 40
    )
    received_micros = (
        _midnight_micros("20210203")
        + rng.randrange(300) * 5 * MINUTE
        - rng.randrange(2)
    )
    return (
        index * 3,
        "feed.jsonl",
        EPOCH + timedelta(microseconds=received_micros),
        payload,
    )
