"""Strict parsers for timestamps, numbers and labels in strings. Unparseable values become null.

Spark's casts are lenient (they trim whitespace and accept ``2025-1-2`` or a bare year), so a regex
validates the format and the cast only rejects impossible dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from curbcast.functions import clock

_DATETIME_MINUTE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A{_DATETIME_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?\z"
_ISO_TIME_PATTERN = rf"\A{_DATETIME_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def clock_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, with a space or ``T`` and up to six fractional digits."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_local_time(text: Column) -> Column:
    """Parse an ISO timestamp without an offset. Seconds are optional in all the ISO parsers."""
    return when(text.rlike(rf"{_ISO_TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def parse_iso_utc_time(text: Column) -> Column:
    """Parse an ISO timestamp with ``Z`` or an offset and convert it to UTC."""
    # Spark's cast accepts an offset only when seconds are present.
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    utc_time = clock.to_utc_ntz(with_seconds.try_cast("timestamp_ltz"))
    return when(text.rlike(rf"{_ISO_TIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"), utc_time)


def parse_iso_time_in_zone(text: Column, time_zone: str) -> Column:
    """Parse an ISO timestamp and convert it to UTC, assuming ``time_zone`` if it has no offset.

    Local times in a DST gap or overlap use the offset in effect before the transition.
    """
    utc_from_local = convert_timezone(
        lit(time_zone), lit("UTC"), parse_iso_local_time(text)
    )
    return coalesce(parse_iso_utc_time(text), utc_from_local)


def zone_number(text: Column) -> Column:
    """Parse a zone id: up to 18 digits and an optional ``.0``. Other fractions become null."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(r"\A\d{1,18}(?:\.0)?\z"), digits.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, rejecting ``NaN`` and ``Infinity``."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def extract_label_value(labels: Column | str, name: str) -> Column:
    """Extract a value from comma-separated ``name="value"`` pairs; empty if the label is absent."""
    return regexp_extract(labels, rf'(?:\A|,){name}="([^"]*)"', 1)


def has_label(labels: Column | str, name: str, value: str) -> Column:
    """Check whether the comma-separated labels contain ``name="value"``."""
    return concat(lit(","), labels).contains(f',{name}="{value}"')
