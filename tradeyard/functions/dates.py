"""Date and timestamp expressions. Calendar dates are always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    substring,
    timestamp_seconds,
    trim,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_DAY_FIRST_PATTERN = r"^(?:0[1-9]|[12]\d|3[01])-(?:0[1-9]|1[0-2])-(?!0000)\d{4}\z"
_ISO_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a strict dd-MM-yyyy date, ignoring surrounding spaces; return null if invalid."""
    trimmed = trim(text)
    # Casting a yyyy-MM-dd string is much cheaper than parsing with a format pattern.
    iso_date = concat(trimmed.substr(7, 4), trimmed.substr(3, 4), trimmed.substr(1, 2))
    return when(trimmed.rlike(_DAY_FIRST_PATTERN), iso_date.try_cast("date"))


def day_first_timestamp(text: Column | str) -> Column:
    """Parse a date with ``parse_day_first_date`` and return it as a timestamp at midnight UTC."""
    return timestamp_seconds(
        unix_date(parse_day_first_date(text)).cast("long") * SECONDS_PER_DAY
    )


def parse_iso_timestamp(text: Column, *, offset_required: bool = True) -> Column:
    """Parse an ISO 8601 timestamp; return null for any other string.

    A timestamp without a UTC offset is ambiguous, so it is only accepted if ``offset_required`` is
    false, in which case it is interpreted in the session time zone.
    """
    offset_pattern = (
        _ISO_OFFSET_PATTERN if offset_required else f"{_ISO_OFFSET_PATTERN}?"
    )
    has_seconds = substring(text, 17, 1) == ":"
    with_seconds = when(has_seconds, text).otherwise(overlay(text, lit(":00"), 17, 0))
    return when(
        text.rlike(rf"^{_ISO_DATETIME_PATTERN}{offset_pattern}\z"),
        with_seconds.try_cast("timestamp_ltz"),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp, formatted as yyyy-MM."""
    return date_format(utc_date(timestamp), "yyyy-MM")
