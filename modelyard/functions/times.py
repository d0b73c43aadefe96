"""Date and time helpers that never convert TIMESTAMP_NTZ values through the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, trunc, unix_date, when, window

from modelyard.functions.columns import as_column

# Supported range in epoch milliseconds: the start of year 1 to the end of year 9999.
FIRST_MILLI = -62_135_596_800_000
LAST_MILLI = 253_402_300_799_999


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr("INTERVAL 1 HOUR") * count


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Uses a time window, so rows with a null timestamp are dropped."""
    return window(as_column(timestamp), "1 hour")["start"]


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    timestamp = as_column(timestamp)
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    return trunc(as_column(timestamp).cast("date"), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert numeric or string epoch milliseconds to a UTC TIMESTAMP_NTZ, or null if invalid or out of range."""
    parsed_millis = as_column(millis).try_cast("bigint")
    timestamp = (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '0.001' SECOND") * parsed_millis
    )
    return when(parsed_millis.between(FIRST_MILLI, LAST_MILLI), timestamp)


def utc_now() -> Column:
    """Return the current UTC time as a TIMESTAMP_NTZ literal, fixed at call time."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
