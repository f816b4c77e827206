"""Strict date parsing and calendar helpers, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    expr,
    lit,
    month,
    regexp_replace,
    timestamp_micros,
    trunc,
    when,
)

# Regex patterns for the supported formats. Year 0000 is rejected as invalid.
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_COMPACT_DATE = r"^(?!0000)(\d{4})(\d\d)(\d\d)"
_COMPACT_TIME = r"(\d\d)(\d\d)"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _parse_temporal(
    text: Column, pattern: str, data_type: str, iso_replacement: str | None = None
) -> Column:
    iso_text = (
        regexp_replace(text, pattern, iso_replacement) if iso_replacement else text
    )
    return when(text.rlike(pattern + r"\z"), iso_text.try_cast(data_type))


def iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return _parse_temporal(text, _ISO_DATE, "date")


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO local timestamp with optional fractional seconds, returning null if invalid."""
    return _parse_temporal(text, _ISO_DATE + _ISO_TIME, "timestamp_ntz")


def compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date, returning null if invalid."""
    return _parse_temporal(text, _COMPACT_DATE, "date", "$1-$2-$3")


def compact_minute(text: Column) -> Column:
    """Parse a yyyyMMddHHmm local timestamp, returning null if invalid."""
    return _parse_temporal(
        text, _COMPACT_DATE + _COMPACT_TIME, "timestamp_ntz", "$1-$2-$3 $4:$5:00"
    )


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def season_start(day: Column) -> Column:
    """Truncate a date to the start of its season: the first of March, June, September or December."""
    return add_months(trunc(day, "month"), -(month(day) % 3))


def local_epoch_micros(local_time: Column) -> Column:
    """Convert a local timestamp to epoch microseconds, ignoring time zones and daylight saving."""
    seconds = (local_time - expr(_EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def as_event_time(local_time: Column) -> Column:
    """Convert a local timestamp to the TIMESTAMP type required by watermarks, treating it as UTC."""
    return timestamp_micros(local_epoch_micros(local_time))
