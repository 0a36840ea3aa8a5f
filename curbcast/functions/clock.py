"""Wall-clock arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``TIMESTAMP_NTZ`` through
the session time zone, which shifts timestamps in the spring DST gap. These helpers avoid that
conversion, so every day has 24 hours regardless of the session time zone.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    isnotnull,
    lit,
    minute,
    replace,
    second,
    timestamp_add,
    to_date,
    unix_date,
    unix_micros,
)

from curbcast.functions.dates import covering_ranges

EPOCH = date(1970, 1, 1)
# Beyond this many range predicates, the query planning cost outweighs the scan savings.
_MAX_RANGES = 32


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def at(moment: date | datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def in_date_range(time: str, first: date, last: date) -> Column:
    """Build a filter for ``first`` to ``last`` inclusive that pushes down to the Parquet scan."""
    return (col(time) >= at(first)) & on_or_before(time, last)


def in_dates(time: str, days: Collection[date]) -> Column:
    """Build a filter for the given dates. Its range predicates push down to the Parquet scan."""
    ranges = covering_ranges(days, _MAX_RANGES)
    if not ranges:
        return lit(False)
    in_range = reduce(or_, (in_date_range(time, *bounds) for bounds in ranges))
    is_exact = sum((last - first).days + 1 for first, last in ranges) == len(set(days))
    return (
        in_range
        if is_exact
        else in_range & to_date(time).cast("string").isin(*map(str, days))
    )


def on_or_before(time: str, last: date) -> Column:
    """Build a filter for timestamps on or before the date ``last``."""
    return (
        col(time) < at(last + timedelta(days=1)) if last < date.max else isnotnull(time)
    )


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add whole wall-clock hours to a timestamp."""
    return timestamp_add("HOUR", lit(hours), time)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp."""
    return timestamp_add("SECOND", lit(seconds), time)


def start_of_day(time: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return to_date(time).cast("timestamp_ntz")


def floor_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(start_of_day(time), hour(time))


def ceil_hour(time: str) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    start = floor_hour(time)
    return add_hours(start, (col(time) > start).cast("int"))


def floor_to_interval(time: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its interval. ``seconds`` must divide a day evenly."""
    second_of_day = hour(time) * 3600 + minute(time) * 60 + second(time)
    return add_seconds(start_of_day(time), second_of_day - second_of_day % seconds)


def hour_number(time: Column | str) -> Column:
    """Return the number of whole wall-clock hours since the Unix epoch."""
    return unix_date(to_date(time)).cast("bigint") * 24 + hour(time)


def from_hour_number(epoch_hours: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp; the inverse of :func:`hour_number`."""
    return add_hours(at(EPOCH), epoch_hours)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in seconds, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_millis(utc_time: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return floor(seconds_between(at(EPOCH), utc_time) * 1000).cast("bigint")


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), at(EPOCH))


def iso_text(time: Column) -> Column:
    """Format a timestamp like ``2025-04-03T07:00:00``, with fractional seconds only if nonzero."""
    return replace(time.cast("string"), lit(" "), lit("T"))


def calendar_columns(time: str) -> dict[str, Column]:
    """Return columns for hour of day, day of week (Monday = 0) and a 0/1 weekend flag."""
    weekday = F.weekday(time)
    return {
        "hour": hour(time),
        "day_of_week": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
    }
