"""Column expressions for event types, parameters and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.numbers import as_column

USER = "user_pseudo_id"

# Tracking format constants: the missing-value sentinel, event names and parameter keys.
NOT_SET = "(not set)"
PURCHASE = "purchase"
SESSION_START = "session_start"
SESSION_ID_PARAM = "ga_session_id"
ENGAGED_PARAM = "session_engaged"

# Purchase funnel events, in funnel order.
FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", PURCHASE)


def is_event(*names: str) -> Column:
    """Check whether the event name exactly matches one of ``names``."""
    return F.col("event_name").isin(*names)


def when_purchase(value: Column | str) -> Column:
    """Return ``value`` for purchase events and null otherwise."""
    return F.when(is_event(PURCHASE), as_column(value))


def when_session_start(value: Column | str) -> Column:
    """Return ``value`` for session start events and null otherwise."""
    return F.when(is_event(SESSION_START), as_column(value))


def step_number(steps: tuple[str, ...]) -> Column:
    """Return the 1-based position of the event name in ``steps``, or null if absent."""
    return F.nullif(F.array_position(F.lit(list(steps)), F.col("event_name")), F.lit(0))


def event_param(key: str, value_field: str) -> Column:
    """Extract ``int_value`` or ``string_value`` from the first parameter matching ``key``.

    Unlike an array ``filter``, this supports codegen and prunes the unused field from the scan.
    """
    position = F.array_position("event_params.key", key).cast("int")
    return F.get(f"event_params.value.{value_field}", position - 1)


def session_id() -> Column:
    """Extract the session ID from a nested event. The ID is unique only per user."""
    return event_param(SESSION_ID_PARAM, "int_value")


def has_duplicate_session_param() -> Column:
    """Check whether the session ID or engagement flag is duplicated and therefore ambiguous."""
    keys = F.col("event_params.key")
    id_count, flag_count = (
        F.array_size(keys) - F.array_size(F.array_remove(keys, key))
        for key in (SESSION_ID_PARAM, ENGAGED_PARAM)
    )
    return F.greatest(id_count, flag_count, F.lit(0)) > 1


def flag_to_boolean(flag: Column | str) -> Column:
    """Return true for exactly ``'1'`` and false for anything else, including null."""
    return as_column(flag).eqNullSafe("1")


def sentinel_to_null(value: Column | str) -> Column:
    """Replace the tracker's ``(not set)`` sentinel with null."""
    return F.nullif(as_column(value), F.lit(NOT_SET))


def is_placeholder(value: Column | str) -> Column:
    """Check whether a string is empty or ``(not set)``; return null for null input."""
    return as_column(value).isin("", NOT_SET)


def order_key() -> Column:
    """Build the surrogate order key ``user_timestamp``; null if either part is null.

    Transaction IDs are too often missing or reused to identify an order.
    """
    return _user_scoped_key("event_timestamp")


def session_key() -> Column:
    """Build the globally unique session key ``user_session``; null if either part is null."""
    return _user_scoped_key("session_id")


def _user_scoped_key(suffix_col: str) -> Column:
    return F.concat(USER, F.lit("_"), F.col(suffix_col).cast("string"))
