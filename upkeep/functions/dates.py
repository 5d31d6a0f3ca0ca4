"""Date and timestamp helpers that use UTC regardless of the session or system time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000
DAY_MICROS = DAY_SECONDS * 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal for ``dt``, or for the current time if it is None."""
    return timestamp_micros(lit(epoch_micros(dt or datetime.now(timezone.utc))))


def time_bucket(timestamp_col: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp_col) / bucket_seconds)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(time_bucket(timestamp_col, DAY_SECONDS).cast("int"))


def utc_month(timestamp_col: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def format_utc_timestamp(timestamp_col: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, keeping any fractional seconds."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp_col)
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def format_utc_minute(timestamp_col: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    return substring_index(format_utc_timestamp(timestamp_col), ":", 2)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key, so dates one year apart differ by 10,000."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def utc_fractional_date_key(timestamp_col: Column | str) -> Column:
    """Return a timestamp's `date_key` in UTC, plus 0.5 for any time after midnight."""
    is_past_midnight = unix_micros(timestamp_col) % DAY_MICROS != 0
    return date_key(utc_date(timestamp_col)) + when(is_past_midnight, 0.5).otherwise(
        0.0
    )


def whole_years_between(start_date_key: Column, end_date_key: Column) -> Column:
    """Return the number of full years between two date keys, truncated toward zero.

    A year starting on 29 February completes on 1 March. If the end precedes the start, full years
    count as negative.
    """
    return ((end_date_key - start_date_key) / 10_000).cast("int")
