"""UTC timestamp functions.

Spark's ``to_timestamp``, ``year`` and ``date_trunc`` depend on the session time zone. These do
not, so a job gives the same result in any session without changing its configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000

_COMMON_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"

# All other supported formats. Group 1 is the local date and time; group 2 is the zone, allowed only after a time of day.
_TIME_OF_DAY_PATTERN = r"\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_ZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_TIMESTAMP_PATTERN = rf"^\s*(\d{{4}}(?:-\d\d(?:-\d\d(?:[T ]{_TIME_OF_DAY_PATTERN})?)?|(?=\s*\z)))(|(?<!-\d\d)(?:{_ZONE_PATTERN}))\s*\z"

_TIMESTAMP_DEFAULTS = "0000-01-01T00:00:00"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _normalise_timestamp(text: Column) -> Column:
    """Fill in a timestamp string's missing fields and zone with defaults. Return null for unsupported formats."""
    local_datetime = F.nullif(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), F.lit("")
    )
    zone = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    return F.concat(
        F.overlay(F.lit(_TIMESTAMP_DEFAULTS), local_datetime, 1),
        F.overlay(F.lit("Z"), zone, 1),
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null if it is malformed or the date is invalid.

    Omitted trailing fields default to their lowest value, and the zone defaults to UTC.
    Nearly all inputs lack only the zone, so they take a fast path that skips normalisation.
    """
    return F.try_to_timestamp(
        F.when(
            text.rlike(_COMMON_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
        ).otherwise(_normalise_timestamp(text))
    )


def time_text(instant: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` in UTC, with six fractional digits unless they are all zero."""
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ)
    )
    text = F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, F.instr(text, ".") + 6, "0")
    ).otherwise(text)


def utc_instant(wall_clock: Column) -> Column:
    """Interpret a date or a timezone-naive timestamp as a UTC timestamp."""
    return F.try_to_timestamp(
        F.concat(wall_clock.cast("timestamp_ntz").cast("string"), F.lit("Z"))
    )


def period_number(instant: Column, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_hour(instant: Column) -> Column:
    return F.timestamp_seconds(period_number(instant, HOUR_SECONDS) * HOUR_SECONDS)


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(period_number(instant, DAY_SECONDS).cast("int"))


def utc_year(instant: Column) -> Column:
    return F.year(utc_date(instant))
