"""Shop days, weeks and clock times. Nothing here depends on the session's time zone."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.numbers import as_column, floor_div

# Lengths of time in microseconds, the unit of event_timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The UTC hour at which a day is loaded, on the following morning.
LOAD_HOUR = 6


def parse_date_string(text: str) -> date:
    """The day named by exactly eight ASCII digits; anything else raises ValueError."""
    if not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"expected a day written yyyyMMdd, got {text!r}")
    return date(int(text[:4]), int(text[4:6]), int(text[6:]))


def format_date_string(day: date) -> str:
    """A day as ``yyyyMMdd``, the form that names its shard."""
    return day.isoformat().replace("-", "")


@dataclass(frozen=True)
class DayRange:
    """The ``yyyyMMdd`` days from ``start`` to ``end``, both included; empty when reversed."""

    start: str
    end: str

    def __post_init__(self) -> None:
        parse_date_string(self.start)
        parse_date_string(self.end)

    @classmethod
    def day_before(cls, run_date: date) -> "DayRange":
        """The one day that the morning load of ``run_date`` is for."""
        yesterday = format_date_string(run_date - timedelta(days=1))
        return cls(yesterday, yesterday)

    def __len__(self) -> int:
        return max(
            0, (parse_date_string(self.end) - parse_date_string(self.start)).days + 1
        )

    def __iter__(self) -> Iterator[str]:
        first = parse_date_string(self.start)
        return (
            format_date_string(first + timedelta(days=offset))
            for offset in range(len(self))
        )

    def __contains__(self, day: str) -> bool:
        return self.start <= day <= self.end


# The days that are loaded and reported when the caller names none.
DEFAULT_RANGE = DayRange("20201101", "20210131")


def parse_day(text: Column | str = "event_date") -> Column:
    """The date of a ``yyyyMMdd`` shard name. This is cheaper than parsing by pattern."""
    return F.make_date(
        F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 8)
    )


def try_parse_day(text: Column | str) -> Column:
    """The date of untrusted text: null unless it is eight ASCII digits naming a real day."""
    dashed = F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return F.when(
        as_column(text).rlike(r"\A(?!0000)[0-9]{8}\z"), dashed.try_cast("date")
    )


def format_day(day: Column | str) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.replace(as_column(day).cast("string"), F.lit("-"))


def week_start(day: Column | str = "event_date") -> Column:
    """The Monday of the date's week."""
    return F.trunc(day, "week")


def month_start(day: Column | str = "event_date") -> Column:
    """The first day of the date's month."""
    return F.trunc(day, "month")


def utc_day(moment: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(moment), DAY))


def utc_micros(day: Column | str, days_later: int, hour: int) -> Column:
    """Microseconds since 1970 at ``hour`` o'clock UTC, ``days_later`` days after the date."""
    return (F.unix_date(day).cast("long") + days_later) * DAY + hour * HOUR
