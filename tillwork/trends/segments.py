"""Shop KPIs by channel, device and country, computed from cleaned events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import month_start
from tillwork.functions.events import USER, when_purchase, when_session_start
from tillwork.functions.numbers import safe_divide, total
from tillwork.marts.blocks import join_first_purchase
from tillwork.marts.kpis import aggregate_by_buyer

CUBE_DIMENSIONS = ("device_category", "country", "traffic_medium")

_EXPANDED_EVENTS_PER_TASK = 1_000_000


def monthly_channel_metrics(events: DataFrame) -> DataFrame:
    """Compute KPIs by month and channel. A buyer is new in the month of their first purchase."""
    keys = ["month_start", "traffic_source", "traffic_medium"]
    buyers = aggregate_by_buyer(
        events.withColumn("month_start", month_start()), keys, amount=F.col
    )
    is_new = month_start("first_purchase_date") == F.col("month_start")
    gross = total("gross")
    orders = total("orders")
    sessions = total("sessions")
    return (
        join_first_purchase(buyers, events, "left")
        .groupBy(*keys)
        .agg(
            gross.alias("gross_revenue"),
            orders.alias("total_orders"),
            F.count(USER).alias("unique_customers"),
            F.count_if(is_new).alias("new_customers"),
            sessions.alias("total_sessions"),
            safe_divide(gross, orders).alias("avg_order_value"),
            safe_divide(100 * orders, sessions).alias("conversion_rate_pct"),
        )
    )


def segment_kpi_cube(
    events: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute exact visitors, sessions, orders and revenue for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first as the highest bit.

    A standard cube with three distinct counts would expand each event 32 times. Instead, rows are
    deduplicated per segment and repartitioned by entity (visitor, session or order), then exploded
    across the grouping sets and deduplicated again without another shuffle.

    Spark sizes those partitions before the explode, so the events are counted first. If one task
    per core is too few, the partition count scales with the expanded size to bound task memory.
    """
    num_grouping_sets = 2 ** len(dimensions)
    min_partitions = events.count() * num_grouping_sets // _EXPANDED_EVENTS_PER_TASK + 1
    repartition_args = (
        [min_partitions]
        if min_partitions > events.sparkSession.sparkContext.defaultParallelism
        else []
    )

    entity_keys = [USER, "session", "order"]
    projected = events.select(
        *dimensions,
        USER,
        when_session_start("session_id").alias("session"),
        when_purchase("event_timestamp").alias("order"),
        when_purchase("purchase_revenue").alias("revenue"),
    )
    # Rows with no session or order represent the visitor; all others emit an extra visitor row.
    is_visitor = F.isnull("session") & F.isnull("order")
    event_fact = F.struct("session", "order", "revenue")
    facts = F.when(is_visitor, F.array(event_fact)).otherwise(
        F.array(event_fact, F.lit(None))
    )
    entities = (
        projected.select(*dimensions, USER, F.inline(facts))
        .groupBy(*dimensions, *entity_keys)
        .agg(F.sum("revenue").alias("revenue"))
        .repartition(*repartition_args, *entity_keys)
    )

    grouping_ids = F.sequence(F.lit(0).cast("long"), F.lit(num_grouping_sets - 1))
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    cube_keys = ["rolled_up", *dimensions]
    expanded = (
        entities.withColumn("rolled_up", F.explode(grouping_ids))
        .withColumns(masked_dimensions)
        .groupBy(*entity_keys, *cube_keys)
        .agg(F.sum("revenue").alias("revenue"))
    )
    has_user_id = F.isnotnull(USER)
    sessions = F.count_if(has_user_id & F.isnotnull("session"))
    orders = F.count_if(has_user_id & F.isnotnull("order"))
    return expanded.groupBy(*cube_keys).agg(
        F.count_if(has_user_id & is_visitor).alias("visitors"),
        sessions.alias("total_sessions"),
        orders.alias("total_orders"),
        total("revenue").alias("gross_revenue"),
        safe_divide(100 * orders, sessions).alias("conversion_rate_pct"),
    )
