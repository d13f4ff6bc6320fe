"""Logical dates, run clocks and UTC calendar arithmetic.

These functions ignore the session time zone, so a job produces the same dates wherever it runs.
"""

import re
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
_NIGHTLY_RUN_TIME = timedelta(hours=23, minutes=30)

Day = date | str

# Maps a row's logical date to the timestamp written to its audit column.
Clock = Callable[[Column], Column]


def logical_date(value: Day) -> date:
    """Validate that ``value`` is a date or a ``YYYY-MM-DD`` string, and return it as a date."""
    text = str(value)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(f"A logical date must look like YYYY-MM-DD, not {text!r}")
    return date.fromisoformat(text)


def date_array(dates: Iterable[Day]) -> Column:
    """Return a sorted, deduplicated array of the given dates."""
    return expr(f"CAST(array({_format_date_literals(dates)}) AS array<date>)")


def is_in_dates(date_column: str, dates: Iterable[Day]) -> Column:
    """Check whether ``date_column`` is in ``dates``. The predicate supports partition pruning."""
    literals = _format_date_literals(dates)
    return expr(f"`{date_column}` IN ({literals})" if literals else "false")


def utc_midnight(ds: Day, days_back: int = 0) -> Column:
    """Return the timestamp for 00:00 UTC, ``days_back`` days before ``ds``."""
    return lit(
        datetime.combine(logical_date(ds) - timedelta(days=days_back), time(), UTC)
    )


def wall_clock(_ds: Column) -> Column:
    """Return the current timestamp, ignoring the logical date."""
    return current_timestamp()


def nightly_clock(ds: Column) -> Column:
    """Return 23:30 UTC on the logical date, which makes audit timestamps reproducible."""
    day_start = unix_date(ds).cast("long") * SECONDS_PER_DAY
    return timestamp_seconds(day_start + _NIGHTLY_RUN_TIME.seconds)


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the period containing a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, SECONDS_PER_HOUR), 24)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + hours * SECONDS_PER_HOUR * 1_000_000
    )


def time_between(
    start: Column | str, end: Column | str, unit_seconds: int = 1
) -> Column:
    """Return ``end - start`` in units of ``unit_seconds``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / (unit_seconds * 1_000_000)


def week_start(date_column: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_column, "week")


def explode_periods(date_column: str, *grains: str) -> Column:
    """Explode a date into one (``grain``, ``period_start``) row per requested grain.

    Supported grains are ``day``, ``week``, ``month`` and ``all``, whose ``period_start`` is null.
    """
    period_starts = {
        "day": col(date_column),
        "week": week_start(date_column),
        "month": trunc(date_column, "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), period_starts[grain].alias("period_start"))
        for grain in grains
    ]
    return inline(array(*periods))


def _format_date_literals(dates: Iterable[Day]) -> str:
    return ", ".join(f"DATE '{day}'" for day in sorted(set(map(logical_date, dates))))
