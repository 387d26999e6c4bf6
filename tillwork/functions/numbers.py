"""Arithmetic helpers for monetary amounts and counts.

Reported amounts are summed as decimals, so results are independent of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS_PER_LOG_UNIT = 256


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column as is, like Spark's built-ins."""
    return F.col(value) if isinstance(value, str) else value


def zero_fill(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_fill(F.sum(value))


def exact(amount: Column | str) -> Column:
    """Cast an amount to a decimal with scale 6 for exact sums and comparisons."""
    return as_column(amount).cast("decimal(28,6)")


def round_amount(amount: Column | str) -> Column:
    """Round a decimal amount to two places for reporting, with ties away from zero."""
    return F.round(amount, 2).cast("double")


def rounded_ratio(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` correctly rounded to two decimals, or null if ``count`` is 0.

    Spark rounds a high-precision decimal quotient to six places, and rounding again turns 0.0049996
    into 0.01. Truncating the quotient to three places first avoids this double rounding.
    """
    amount = as_column(amount).cast("decimal(38,6)")
    count = F.nullif(as_column(count), F.lit(0)).cast("decimal(20,0)")
    remainder = amount % (count * F.expr("0.001"))
    return round_amount((amount - remainder) / count)


def avg_order_value(gross_revenue: Column | str, order_count: Column | str) -> Column:
    """Return gross revenue per order, rounded for reporting; null if there are no orders."""
    return rounded_ratio(gross_revenue, order_count)


def conversion_rate(order_count: Column | str, session_count: Column | str) -> Column:
    """Return orders per 100 sessions, rounded. May exceed 100; null if there are no sessions."""
    return rounded_ratio(as_column(order_count) * 100, session_count)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding; return null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor without casting to double."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def log_bucket(value: Column | str) -> Column:
    """Return an order-preserving log-scale bucket index. Each bucket is 0.4% wide.

    This splits any distribution of amounts, counts or delays into narrow ordered buckets without
    sampling it first. The full range of 38-digit numbers spans fewer than 50,000 buckets.
    """
    value = as_column(value).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
