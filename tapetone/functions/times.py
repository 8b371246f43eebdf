"""Helpers for parsing, truncating and formatting timestamps that are stored as strings.

The data uses three time zone conventions: prices are in exchange local time, publication times
may have any UTC offset, and fetch times are in UTC. Every timestamp returned is a
``timestamp_ntz``. Nothing is converted through the session time zone, which would shift values
that fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/New_York"
CLOSING_HOUR = 16
UNDATED = "undated"

# Validate the format first: Spark's cast also accepts bare dates, single-digit fields and extra
# whitespace.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_PUBLICATION_TIME_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,6}})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def clock_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` without time zone conversion; other formats return null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def publication_time(text: Column) -> Column:
    """Parse an ISO 8601 string and normalize it to UTC; other formats return null.

    The seconds may have up to six fractional digits, optionally followed by ``Z`` or an offset
    such as ``-05:00``. A value with neither is treated as UTC.
    """
    sign = F.substring(text, -6, 1)
    offset_hours = F.concat(sign, F.substring(text, -5, 2)).try_cast("int")
    offset_minutes = F.concat(sign, F.substring(text, -2, 2)).try_cast("int")
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    converted = F.timestamp_add(
        "MINUTE", -(offset_hours * 60 + offset_minutes), local_time
    )
    already_utc = F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    utc_time = F.when(sign.isin("+", "-"), converted).otherwise(already_utc)
    return F.when(text.rlike(_PUBLICATION_TIME_PATTERN), utc_time)


def event_date(time: Column) -> Column:
    """Return the date of a timestamp, without time zone conversion."""
    return time.cast("date")


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(time.cast("string"), ".", 1)


def format_day_partition(time: Column) -> Column:
    """Return a timestamp's day partition value: ``yyyy-MM-dd``, or ``undated`` for null."""
    return F.coalesce(event_date(time).cast("string"), F.lit(UNDATED))


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def second_of_day(time: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return seconds_between(_truncate_to_day(time), time)


def whole_second(time: Column) -> Column:
    """Truncate a timestamp to the second."""
    return F.timestamp_add("SECOND", second_of_day(time), _truncate_to_day(time))


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(time), _truncate_to_day(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def exchange_time(utc: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert a UTC timestamp to exchange local time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def _truncate_to_day(time: Column) -> Column:
    return event_date(time).cast("timestamp_ntz")
