"""Time-of-day parsing, hour ranges and UTC dates as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted clock text after trimming spaces: H:MM:SS or H:MM (hour 1-2 digits).
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"

# Rounding of a range end up to the hour: 59 minutes, in seconds.
END_ROUNDING_SECONDS = 3540
SECONDS_PER_DAY = 86400


def clock_seconds(text: Column) -> Column:
    """Seconds of day of ``H:MM:SS`` / ``H:MM`` text, NULL when unreadable.

    The shape is tested first; the clock is then read once, as an instant of
    1970-01-01 in UTC.  A filter on the result repeats the expression, so it
    has to be short: Java never compiles methods of over 8,000 bytecodes.
    """
    t = F.trim(text)
    clock = F.substring_index(F.concat(F.rtrim(t, F.lit("\r\n")), F.lit(":00")), ":", 3)
    instant = F.when(t.rlike(CLOCK_PATTERN), F.concat(F.lit("1970-01-01 "), clock, F.lit("Z")))
    return F.unix_seconds(instant.try_cast("timestamp")).cast("int")


def first_hour(start_seconds: Column) -> Column:
    """First covered hour: the start truncated to the hour."""
    return F.floor(start_seconds / 3600).cast("int")


def end_hour(end_seconds: Column, wrap_midnight: bool = True) -> Column:
    """Exclusive end hour: the end plus 59 minutes, which wraps at midnight or, without ``wrap_midnight``, stops there."""
    rounded = end_seconds + END_ROUNDING_SECONDS
    return F.floor((rounded % SECONDS_PER_DAY if wrap_midnight else rounded) / 3600).cast("int")


def hour_range(lo: Column, hi: Column) -> Column:
    """Array of the hours in ``[lo, hi)``; empty when either is NULL or the range is empty.

    The guard matters because ``sequence(lo, hi)`` counts down when ``lo > hi``.
    Pass plain columns: each argument appears several times in the result.
    """
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo < hi), F.sequence(lo, hi - 1)).otherwise(
        F.array().cast("array<int>")
    )


def with_hour_bounds(df: DataFrame, start: str = "start_time", end: str = "end_time", wrap_midnight: bool = True) -> DataFrame:
    """Add ``lo_hour`` (first covered hour) and ``hi_hour`` (exclusive end hour)."""
    return df.withColumn("lo_hour", first_hour(clock_seconds(F.col(start)))).withColumn(
        "hi_hour", end_hour(clock_seconds(F.col(end)), wrap_midnight)
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
