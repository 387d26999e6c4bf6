"""Flatten nested source events into the landing table, then stage them as cleaned events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.days import parse_day
from tillwork.functions.events import (
    ENGAGED_PARAM,
    USER,
    event_param,
    flag_to_boolean,
    is_event,
    order_key,
    has_duplicate_session_param,
    sentinel_to_null,
    session_id,
)
from tillwork.functions.numbers import zero_fill

# Best available natural key, since the tracker provides no event id.
EVENT_KEY = ["event_date", "event_timestamp", "event_name", USER]

MONEY_COLUMNS = ["purchase_revenue", "refund_value", "tax_value", "shipping_value"]

# Maps landing columns to their source struct fields.
_FLATTENED_FIELDS = {
    "traffic_source": "traffic_source.source",
    "traffic_medium": "traffic_source.medium",
    "transaction_id": "ecommerce.transaction_id",
    **{name: f"ecommerce.{name}" for name in MONEY_COLUMNS},
    "device_category": "device.category",
    "operating_system": "device.operating_system",
    "country": "geo.country",
}


def with_session_params(events: DataFrame) -> DataFrame:
    """Add ``session_id`` and ``session_engaged``, failing the job if an event duplicates either."""
    error_message = F.concat(
        F.lit("repeated session parameter in an event of "), "event_date"
    )
    duplicate_check = F.when(
        has_duplicate_session_param(), F.raise_error(error_message)
    )
    return events.withColumns(
        {
            "session_id": duplicate_check.otherwise(session_id()),
            "session_engaged": duplicate_check.otherwise(
                event_param(ENGAGED_PARAM, "string_value")
            ),
        }
    )


def flatten_structs(events: DataFrame, *also: str) -> DataFrame:
    """Select the event key, the columns in ``also``, and ten struct fields as top-level columns."""
    flattened_cols = (
        F.col(field).alias(name) for name, field in _FLATTENED_FIELDS.items()
    )
    return events.select(*EVENT_KEY, *also, *flattened_cols)


def stamp_ingestion(df: DataFrame, timestamp: datetime | None = None) -> DataFrame:
    """Add ``ingested_at`` with the given timestamp, defaulting to the query execution time."""
    return df.withColumn(
        "ingested_at", F.current_timestamp() if timestamp is None else F.lit(timestamp)
    )


def flatten_events(
    events: DataFrame, ingested_at: datetime | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Flatten to the 17 landing columns plus ``also``, with no filtering, cleaning or deduplication."""
    flattened = flatten_structs(
        with_session_params(events), "session_id", "session_engaged", *also
    )
    return stamp_ingestion(flattened, ingested_at)


def select_staging_columns(raw_events: DataFrame) -> DataFrame:
    """Select the landing columns that reports may use."""
    return raw_events.drop("operating_system")


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Clean the landing table row by row: parse dates and flags, zero-fill amounts, add order keys."""
    return select_staging_columns(raw_events).withColumns(
        {
            "event_date": parse_day(),
            "session_engaged": flag_to_boolean("session_engaged"),
            "transaction_id": sentinel_to_null("transaction_id"),
            **{name: zero_fill(name) for name in MONEY_COLUMNS},
            "order_key": order_key(),
        }
    )


def filter_event(events: DataFrame, *event_names: str) -> DataFrame:
    """Keep events whose name exactly matches one of ``event_names``."""
    return events.filter(is_event(*event_names))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
