"""Daily and weekly KPI marts, each built in one pass over purchases and session starts, without joins.

Events are aggregated in stages: to distinct orders and sessions, to one row per period and buyer,
and to one row per period. The first shuffle is keyed by order or session, which avoids skew from
high-volume users. The window that classifies buyers as new or returning then sees only one row
per buyer and period.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.days import week_start
from tillwork.functions.events import (
    PURCHASE,
    SESSION_START,
    USER,
    is_event,
    when_purchase,
    when_session_start,
)
from tillwork.functions.numbers import (
    avg_order_value,
    conversion_rate,
    exact,
    round_amount,
    total,
    zero_fill,
)
from tillwork.operators.events import filter_event
from tillwork.operators.joins import union_all
from tillwork.sources.scratch import materialize

WEEK_KEY = ["week_start_date", "year"]


def daily_metrics(events: DataFrame) -> DataFrame:
    """Compute the ten KPIs for each day that has a purchase.

    Orders are deduplicated by user and timestamp, but revenue is summed over all purchase rows.
    Only refunds on purchase events are included. Sessions are null on days without a session start.
    """
    return _build_daily_metrics(
        aggregate_by_buyer(
            filter_event(events, PURCHASE, SESSION_START), ["event_date"]
        )
    )


def weekly_metrics(events: DataFrame, year_basis: str = "calendar") -> DataFrame:
    """Compute the ten KPIs for each week (starting Monday) that has any event.

    With the ``calendar`` basis, a week spanning two years is split into two rows that both report
    the full week's customer counts. With ``iso`` it stays one row. Average order value is computed
    from the rounded gross revenue.
    """
    kpi_events = union_all(
        [filter_event(events, PURCHASE, SESSION_START), _event_dates(events)]
    )
    return _build_weekly_metrics(
        aggregate_by_buyer(with_week_key(kpi_events, year_basis), WEEK_KEY)
    )


def daily_and_weekly_metrics(
    events: DataFrame, year_basis: str = "calendar"
) -> tuple[DataFrame, DataFrame]:
    """Build both marts from one materialized aggregate, so the large shuffle runs only once."""
    buyer_days = materialize(_aggregate_buyer_days(events, year_basis))
    buyer_weeks = (
        with_week_key(buyer_days, year_basis)
        .groupBy(*WEEK_KEY, USER)
        .agg(
            *(F.sum(name).alias(name) for name in ("gross", "refund")),
            *(F.sum(f"first_{name}").alias(name) for name in ("orders", "sessions")),
        )
    )
    return _build_daily_metrics(buyer_days), _build_weekly_metrics(buyer_weeks)


def with_week_key(events: DataFrame, year_basis: str = "calendar") -> DataFrame:
    """Add the weekly mart's key: the week's Monday and the event's ``calendar`` or ``iso`` year."""
    if year_basis not in ("calendar", "iso"):
        raise ValueError(f"year_basis must be 'calendar' or 'iso', got {year_basis!r}")
    thursday = F.date_add(week_start(), 3)
    year = F.year(thursday if year_basis == "iso" else "event_date")
    return events.withColumns(
        {"week_start_date": week_start(), "year": year.cast("long")}
    )


def aggregate_by_buyer(
    events: DataFrame, keys: Sequence[str], amount: Callable[[str], Column] = exact
) -> DataFrame:
    """Aggregate ``gross``, ``refund``, ``orders`` and ``sessions`` per group and buyer.

    Sessions and anything else not attributed to a buyer go to the group's null-user row. Amounts
    are null without a purchase, and sessions are null without a session start.
    """
    # Null out the name and user of other events so partial aggregation reduces them to one row
    # per group before the shuffle.
    is_kpi_event = is_event(PURCHASE, SESSION_START)
    orders_and_sessions = events.groupBy(
        *keys,
        F.when(is_kpi_event, F.col("event_name")).alias("event_name"),
        F.when(is_kpi_event, F.col(USER)).alias(USER),
        _order_or_session_key(),
    ).agg(
        F.sum(when_purchase(amount("purchase_revenue"))).alias("gross"),
        F.sum(when_purchase(amount("refund_value"))).alias("refund"),
    )
    has_keys = F.isnotnull(USER) & F.isnotnull("unit")
    return orders_and_sessions.groupBy(*keys, when_purchase(USER).alias(USER)).agg(
        F.sum("gross").alias("gross"),
        F.sum("refund").alias("refund"),
        F.count_if(when_purchase(has_keys)).alias("orders"),
        F.sum(when_session_start(has_keys.cast("long"))).alias("sessions"),
    )


def _aggregate_buyer_days(events: DataFrame, year_basis: str) -> DataFrame:
    """Compute daily ``aggregate_by_buyer`` totals, plus first-in-week order and session counts.

    An order or session can appear on several days, which are tracked in a weekday bitmask.
    """
    kpi_events = with_week_key(
        filter_event(events, PURCHASE, SESSION_START), year_basis
    )
    weekday_masks = kpi_events.groupBy(
        *WEEK_KEY, "event_name", USER, _order_or_session_key()
    ).agg(F.bit_or(F.expr("shiftleft(1, weekday(event_date))")).alias("weekdays"))
    exploded = weekday_masks.withColumn(
        "weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    has_keys = (F.isnotnull(USER) & F.isnotnull("unit")).cast("long")
    counts = exploded.filter("bit_get(weekdays, weekday) = 1").select(
        F.date_add("week_start_date", "weekday").alias("event_date"),
        when_purchase(USER).alias(USER),
        when_purchase(has_keys).alias("orders"),
        when_session_start(has_keys).alias("sessions"),
        F.expr("weekdays % shiftleft(1, weekday) = 0").alias("is_first"),
    )
    amounts = filter_event(events, PURCHASE).select(
        "event_date",
        exact("purchase_revenue").alias("gross"),
        exact("refund_value").alias("refund"),
    )
    return (
        union_all([counts, amounts, _event_dates(events)])
        .groupBy("event_date", USER)
        .agg(
            *(F.sum(name).alias(name) for name in ("gross", "refund", "sessions")),
            total("orders").alias("orders"),
            total(F.when(F.col("is_first"), F.col("orders"))).alias("first_orders"),
            F.sum(F.when(F.col("is_first"), F.col("sessions"))).alias("first_sessions"),
        )
    )


def _order_or_session_key() -> Column:
    """Return the per-user deduplication key: the purchase timestamp or the session id."""
    return F.coalesce(
        when_purchase("event_timestamp"), when_session_start("session_id")
    ).alias("unit")


def _event_dates(events: DataFrame) -> DataFrame:
    """Return the distinct event dates, which is all the marts need from other event types.

    On a date-partitioned table, this does not require scanning the data.
    """
    return events.select("event_date").distinct()


def _build_daily_metrics(buyer_totals: DataFrame) -> DataFrame:
    purchase_days = _aggregate_by_period(buyer_totals, ["event_date"]).filter(
        "gross IS NOT NULL"
    )
    return _select_kpis(
        purchase_days.withColumn("order_value_base", F.col("gross")), ["event_date"]
    )


def _build_weekly_metrics(buyer_totals: DataFrame) -> DataFrame:
    week_window = Window.partitionBy("week_start_date")
    weeks = _aggregate_by_period(buyer_totals, WEEK_KEY).withColumns(
        {
            **{name: zero_fill(name) for name in ("gross", "refund", "sessions")},
            **{
                name: F.sum(name).over(week_window) for name in ("buyers", "new_buyers")
            },
            "order_value_base": F.round("gross", 2),
            "week_end_date": F.date_add("week_start_date", 6),
            "iso_week_number": F.weekofyear("week_start_date").cast("long"),
        }
    )
    weeks = weeks.withColumn("buyers", F.nullifzero("buyers"))
    return _select_kpis(
        weeks, ["week_start_date", "week_end_date", "iso_week_number", "year"]
    )


def _aggregate_by_period(
    buyer_totals: DataFrame, period_cols: Sequence[str]
) -> DataFrame:
    """Aggregate totals per period, counting each buyer once per value of ``period_cols[0]``."""
    previous_period = F.lag(period_cols[0]).over(
        Window.partitionBy(USER).orderBy(*period_cols)
    )
    is_buyer = F.isnotnull(USER)
    return (
        buyer_totals.withColumn("previous", previous_period)
        .groupBy(*period_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("gross", "refund", "orders", "sessions")
            ),
            F.count_if(is_buyer & ~F.equal_null("previous", period_cols[0])).alias(
                "buyers"
            ),
            F.count_if(is_buyer & F.isnull("previous")).alias("new_buyers"),
        )
    )


def _select_kpis(totals: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    new_buyers = F.when(F.col("buyers") > 0, F.col("new_buyers"))
    return totals.select(
        *period_cols,
        round_amount("gross").alias("gross_revenue"),
        round_amount("refund").alias("refund_amount"),
        round_amount(F.col("gross") - F.col("refund")).alias("net_revenue"),
        F.col("orders").alias("total_orders"),
        avg_order_value("order_value_base", "orders").alias("avg_order_value"),
        F.col("buyers").alias("unique_customers"),
        new_buyers.alias("new_customers"),
        (F.col("buyers") - new_buyers).alias("returning_customers"),
        F.col("sessions").alias("total_sessions"),
        conversion_rate("orders", "sessions").alias("conversion_rate_pct"),
    )
