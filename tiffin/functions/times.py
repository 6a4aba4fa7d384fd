"""UTC timestamp arithmetic.

All calculations use microseconds since the Unix epoch, so the session time zone has no effect.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    overlay,
    pmod,
    regexp_extract,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Capture groups: date, time of day and UTC offset. The last two are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$"
)
_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)$"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null if it is invalid.

    A plain cast would accept a bare year or a time without a date, and would use the session time
    zone when the offset is missing. Short forms are therefore validated and normalized first.
    """
    date, time_of_day, utc_offset = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    normalized = concat(
        nullif(date, lit("")),
        lit("T"),
        overlay(lit("00:00:00"), translate(time_of_day, ",", "."), 1),
        overlay(lit("Z"), utc_offset, 1),
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the timestamp's period, counted from the Unix epoch; negative before 1970."""
    return call_function(
        "div", unix_micros(floor_to(timestamp, period)), lit(to_micros(period))
    )


def floor_to(timestamp: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to an epoch-aligned period boundary."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def ceil_to(timestamp: Column | str, period: timedelta) -> Column:
    """Return the first epoch-aligned period boundary at or after the timestamp."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(to_micros(period))))


def shift_timestamp(
    timestamp: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift a timestamp by a duration, or by an integer multiple of it."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_micros(duration)).cast("bigint") * multiplier
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def elapsed(start: Column | str, end: Column | str, unit: timedelta = MINUTE) -> Column:
    """Return the unrounded time from start to end, in minutes unless another unit is given."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)
