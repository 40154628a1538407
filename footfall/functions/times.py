"""UTC time bucketing and strict timestamp parsing."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lpad,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    translate,
    trunc,
    unix_micros,
    when,
)

from footfall.functions.numbers import (
    parse_epoch_micros,
    integer_divide,
    spells_number,
    null_outside_range,
)

_HOUR, _SIXTY = r"(?:[01]\d|2[0-3])", r"[0-5]\d"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = rf"{_HOUR}:{_SIXTY}(?::{_SIXTY}(?:\.\d++)?)?"

# Group 1 captures the local date and time, group 2 the UTC offset.
_ISO_TIMESTAMP = (
    rf"\A({_DATE}(?:\z|[T ]{_TIME_OF_DAY}))(?:Z|([+-]{_HOUR}:?{_SIXTY}))?\z"
)

# The format that nearly all clients send, which a direct cast parses correctly.
_COMMON_TIMESTAMP = (
    r"\A2\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]0\d:[03]0)\z"
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def first_of_month(moment: datetime) -> date:
    """Return the first day of the UTC month containing the datetime."""
    return as_utc(moment).date().replace(day=1)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return timestamp_micros(lit(to_micros(as_utc(moment) - EPOCH)))


def truncate_to_hour(timestamp: Column | str = "occurred_at") -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_seconds(time_bucket_index(timedelta(hours=1), timestamp) * 3600)


def truncate_to_day(timestamp: Column | str = "occurred_at") -> Column:
    """Truncate a timestamp to its date."""
    return to_date(timestamp)


def truncate_to_week(timestamp: Column | str = "occurred_at") -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column | str = "occurred_at") -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(timestamp), "month")


def time_bucket_index(
    width: timedelta, timestamp: Column | str = "occurred_at"
) -> Column:
    """Return the index of the ``width``-sized bucket since the Unix epoch, negative before 1970."""
    epoch_micros = unix_micros(timestamp)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, lit(to_micros(width))), to_micros(width)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 or Unix timestamp string within the years 1 to 9999.

    Any other input returns null. A direct cast would accept strings such as ``2024`` or
    ``12:30:00``, and would reject an offset after a time without seconds.
    """
    local_timestamp = regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp")
    offset_hhmm = lpad(
        translate(regexp_extract(text, _ISO_TIMESTAMP, 2), ":", ""), 5, "0"
    ).cast("long")
    offset_minutes = integer_divide(offset_hhmm, 100) * 60 + offset_hhmm % 100
    epoch_micros = when(spells_number(text), parse_epoch_micros(text)).otherwise(
        unix_micros(local_timestamp) - offset_minutes * to_micros(timedelta(minutes=1))
    )
    min_micros, max_micros = (
        to_micros(as_utc(bound) - EPOCH) for bound in (datetime.min, datetime.max)
    )
    return when(text.rlike(_COMMON_TIMESTAMP), text.try_cast("timestamp")).otherwise(
        timestamp_micros(null_outside_range(epoch_micros, min_micros, max_micros))
    )
