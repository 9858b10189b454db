"""Strict parsing of date and timestamp strings.

All times are UTC regardless of the session time zone. Unsupported formats and invalid dates
return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive range of daytime hours, and weekend day numbers (Sunday = 0).
DAYTIME_HOURS = (6, 21)
WEEKEND_DAYS = (0, 6)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_EVENT_TIME_PATTERN = rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}"
_VERSION_TIME_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?"


def _match_or_null(column: str, pattern: str) -> Column:
    text = F.col(column)
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def _parse_utc_timestamp(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def event_time(column: str = "event_timestamp") -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp with a space or `T` separator."""
    return _parse_utc_timestamp(_match_or_null(column, _EVENT_TIME_PATTERN))


def parse_event_time_ntz(column: str = "event_timestamp") -> Column:
    """Parse the event time as a UTC `timestamp_ntz`, for extracting dates and hours."""
    return _match_or_null(column, _EVENT_TIME_PATTERN).try_cast("timestamp_ntz")


def parse_version_time(column: str = "last_updated") -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` timestamp with optional fractional seconds."""
    return _parse_utc_timestamp(_match_or_null(column, _VERSION_TIME_PATTERN))


def parse_iso_date(column: str) -> Column:
    """Parse a `yyyy-MM-dd` date."""
    return _match_or_null(column, _DATE_PATTERN).try_cast("date")


def ceil_second(timestamp: Column) -> Column:
    """Convert `timestamp` to epoch seconds, rounding up."""
    return F.unix_seconds(timestamp + F.expr("INTERVAL 999999 MICROSECONDS"))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned bucket that contains `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def is_weekend(timestamp: Column) -> Column:
    """Return true for Saturday and Sunday, and false for other days or a null timestamp."""
    return F.coalesce(day_of_week(timestamp).isin(*WEEKEND_DAYS), F.lit(False))


def day_or_night(
    timestamp: Column, day_label: str = "Day", night_label: str = "Night"
) -> Column:
    """Return `day_label` from 06:00 to 21:59, and `night_label` for other times or null."""
    return F.when(F.hour(timestamp).between(*DAYTIME_HOURS), day_label).otherwise(
        night_label
    )
