"""Conversion analysis for site search and A/B experiments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.events import (
    PURCHASE,
    USER,
    event_param,
    session_id,
    session_key,
)
from tillwork.functions.numbers import safe_divide
from tillwork.journeys.sessions import SESSION_KEYS
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.joins import null_safe_join
from tillwork.sources.scratch import materialize


def search_term_conversion(nested_events: DataFrame) -> DataFrame:
    """Count searches, sessions and converted sessions per search term.

    A session converts if it has a purchase at or after the search. Terms are lowercased and
    trimmed, and redelivered searches are deduplicated. Searches without a tracked session still
    count as searches. A frequent term with low conversion suggests a catalogue or search gap.
    """
    events = nested_events.withColumn("session_id", session_id())
    term = F.lower(F.trim(event_param("search_term", "string_value"))).alias(
        "search_term"
    )
    searches = filter_event(events, "view_search_results").select(
        *SESSION_KEYS, "event_timestamp", term
    )
    sessions = (
        searches.filter("search_term != ''")
        .distinct()
        .groupBy(*SESSION_KEYS, "search_term")
        .agg(F.count("*").alias("searches"), F.min("event_timestamp").alias("since"))
    )
    session_count = F.count(session_key())
    converted_count = F.count_if("converted")
    flagged_sessions = _with_conversion(
        sessions, filter_not_null(events, *SESSION_KEYS), SESSION_KEYS
    )
    return flagged_sessions.groupBy("search_term").agg(
        F.sum("searches").alias("search_count"),
        session_count.alias("session_count"),
        converted_count.alias("converted_sessions"),
        safe_divide(100 * converted_count, session_count).alias("conversion_rate_pct"),
    )


def experiment_results(nested_events: DataFrame) -> DataFrame:
    """Count exposed and converted users per variant, with a z-test against the control.

    Variant names are prefixed with the experiment name, as in ``banner_b``, and the first in sort
    order is the control. Users exposed to multiple variants of one experiment, notably shared IDs,
    cannot be attributed to any of them and are reported on a row with a null variant.
    """
    events = filter_not_null(nested_events, USER, "event_timestamp")
    exploded_params = events.select(USER, "event_timestamp", F.inline("event_params"))
    variant = F.col("value.string_value")
    assignments = (
        exploded_params.filter((F.col("key") == "experiment") & (variant != ""))
        .groupBy(USER, F.regexp_replace(variant, r"_[^_]*\z", "").alias("experiment"))
        .agg(
            F.when(F.min(variant) == F.max(variant), F.min(variant)).alias("variant"),
            F.min("event_timestamp").alias("since"),
        )
    )
    variant_stats = materialize(
        _with_conversion(assignments, events, [USER])
        .groupBy("experiment", "variant")
        .agg(F.count("*").alias("users"), F.count_if("converted").alias("buyers"))
    )
    control = F.min_by(F.struct("variant", "users", "buyers"), "variant").alias(
        "control"
    )
    with_control = null_safe_join(
        variant_stats, variant_stats.groupBy("experiment").agg(control), ["experiment"]
    )
    is_treatment = F.col("variant") != F.col("control.variant")
    return with_control.select(
        *variant_stats.columns, *_z_test_against_control(is_treatment)
    )


def experiment_lift(
    exposures: DataFrame, variants: DataFrame, nested_events: DataFrame
) -> DataFrame:
    """Count exposed and converted users per defined variant, with a z-test against its control.

    Conversions count from a user's first exposure. Users exposed to multiple variants of one
    experiment are excluded from it. Exposures without a user, timestamp or known variant are
    ignored. Comparisons are computed only for experiments with exactly one control.
    """
    valid_exposures = filter_not_null(exposures, USER, "exposed_at").join(
        variants, "variant_id"
    )
    assignments = valid_exposures.groupBy(USER, "experiment").agg(
        F.when(F.min("variant_id") == F.max("variant_id"), F.min("variant_id")).alias(
            "variant_id"
        ),
        F.min(F.unix_micros("exposed_at")).alias("since"),
    )
    counts = (
        _with_conversion(
            filter_not_null(assignments, "variant_id"), nested_events, [USER]
        )
        .groupBy("variant_id")
        .agg(F.count("*").alias("users"), F.count_if("converted").alias("buyers"))
    )
    variant_stats = materialize(
        variants.join(counts, "variant_id", "left").fillna(0, ["users", "buyers"])
    )
    unique_control = F.when(
        F.count("*") == 1, F.max(F.struct("users", "buyers"))
    ).alias("control")
    controls = (
        variant_stats.filter("is_control").groupBy("experiment").agg(unique_control)
    )
    with_control = null_safe_join(variant_stats, controls, ["experiment"], "left")
    return with_control.select(
        *variant_stats.columns,
        *_z_test_against_control(~F.col("is_control").eqNullSafe(True))
    )


def _z_test_against_control(is_treatment: Column) -> tuple[Column, ...]:
    """Return the conversion rate, plus the lift and two-proportion z-score against ``control``."""
    rate = safe_divide("buyers", "users")
    lift = F.when(is_treatment, rate - safe_divide("control.buyers", "control.users"))
    pooled_rate = safe_divide(
        F.expr("buyers + control.buyers"), F.expr("users + control.users")
    )
    inverse_size_sum = safe_divide(F.lit(1), "users") + safe_divide(
        F.lit(1), "control.users"
    )
    return (
        (100 * rate).alias("conversion_rate_pct"),
        (100 * lift).alias("lift_points"),
        safe_divide(
            lift, F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum)
        ).alias("z_score"),
    )


def _with_conversion(
    df: DataFrame, events: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a ``converted`` flag, true if the join key has a purchase at or after ``since``."""
    purchases = filter_event(events, PURCHASE).groupBy(*join_keys)
    latest_purchases = purchases.agg(F.max("event_timestamp").alias("last_purchase"))
    is_converted = F.col("last_purchase") >= F.col("since")
    return null_safe_join(df, latest_purchases, join_keys, "left").withColumn(
        "converted", is_converted
    )
