"""Epoch and calendar conversions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    timestamp_millis,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

# SQL timestamp range in epoch seconds: from the start of year 1 to the start of year 10000 (exclusive).
MIN_EPOCH_SECOND = -62_135_596_800
END_EPOCH_SECOND = 253_402_300_800


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to milliseconds; null if NaN, infinite or out of range."""
    in_range = (seconds >= MIN_EPOCH_SECOND) & (seconds < END_EPOCH_SECOND)
    return when(
        in_range, timestamp_millis((seconds.cast("double") * 1000).cast("bigint"))
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's week in UTC."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))
