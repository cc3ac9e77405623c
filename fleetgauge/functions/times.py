"""Time arithmetic and conversions for the scheduler's integer dates (yyyymmdd) and times (hhmmss)."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    pmod,
    to_date,
    try_make_timestamp,
    unix_micros,
    when,
)

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.numbers import truncated_ratio

MICROS_PER_SECOND = 1_000_000


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``duration`` that contains ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return truncated_ratio(
        epoch_micros - pmod(epoch_micros, lit(to_micros(duration))), to_micros(duration)
    )


def month_ago(now: ColumnOrName) -> Column:
    """Return the date one calendar month before ``now`` as yyyymmdd, clamped to that month's last day."""
    day = add_months(to_date(now), -1)
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def _digit_groups(value: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split yyyymmdd or hhmmss into its three parts."""
    return (
        truncated_ratio(value, 10_000),
        truncated_ratio(value, 100) % 100,
        as_column(value) % 100,
    )


def duration_seconds(hhmmss: ColumnOrName) -> Column:
    """Convert a scheduler duration to seconds. The hours may exceed 99."""
    hours, minutes, seconds = _digit_groups(hhmmss)
    return hours * 3600 + minutes * 60 + seconds


def scheduler_day(yyyymmdd: ColumnOrName) -> Column:
    """Round a scheduler date down to a valid date, for comparison with valid dates from 1970 onward."""
    year, month, day = _digit_groups(
        least(greatest(yyyymmdd, lit(19700101)), lit(99981231))
    )
    month_start = make_date(year, least(greatest(month, lit(1)), lit(12)), lit(1))
    day = when(month < 1, 0).when(month > 12, 31).otherwise(day)
    return least(date_add(month_start, (day - 1).cast("int")), last_day(month_start))


def scheduler_timestamp(yyyymmdd: ColumnOrName, hhmmss: ColumnOrName) -> Column:
    """Convert a scheduler date and time to a UTC timestamp, or null if either is invalid."""
    hours, minutes, seconds = _digit_groups(hhmmss)
    is_in_range = (
        as_column(yyyymmdd).between(10_000_000, 99_999_999)
        & (as_column(hhmmss) >= 0)
        & (seconds < 60)
    )
    timestamp = try_make_timestamp(
        *_digit_groups(yyyymmdd), hours, minutes, seconds, lit("UTC")
    )
    return when(is_in_range, timestamp)
