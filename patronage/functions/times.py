"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_end(timestamp: Column | str) -> Column:
    """Return the last day of a timestamp's UTC calendar month."""
    return F.last_day(utc_date(timestamp))


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of a timestamp's epoch-aligned tumbling window of length ``seconds``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods between two timestamps; 23:00 to 01:00 counts as zero."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY).cast(
        "int"
    )
