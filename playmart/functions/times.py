"""Event time conversions from epoch milliseconds to UTC timestamps, dates and time dimension keys.

Timestamps have no time zone (``timestamp_ntz``) and are interpreted as UTC. Conversions avoid
timezone-aware timestamps, which would shift the hour skipped by a daylight saving transition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first millisecond of year 1 and the last of year 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999


def is_valid_epoch_ms(millis: Column) -> Column:
    """Check whether epoch milliseconds fall in the years 1 to 9999; null for null input."""
    return millis.between(EARLIEST_MS, LATEST_MS)


def divide_toward_zero(dividend: Column, divisor: int) -> Column:
    """Perform integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


def period_number(millis: Column, period_ms: int) -> Column:
    """Return the index since the epoch of the period containing ``millis``; negative before 1970."""
    return divide_toward_zero(millis, period_ms) - (millis % period_ms < 0).cast("int")


def whole_second(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero; null if out of range."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    seconds = F.when(is_valid_epoch_ms(millis), divide_toward_zero(millis, 1000))
    return F.timestamp_add("SECOND", seconds, epoch)


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date; null if out of range."""
    days = F.when(is_valid_epoch_ms(millis), period_number(millis, DAY_MS))
    return F.date_from_unix_date(days.cast("int"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a whole-second timestamp to the hour; ``date_trunc`` would add a time zone."""
    return F.timestamp_add(
        "SECOND", -(F.minute(timestamp) * 60 + F.second(timestamp)), timestamp
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def time_key(timestamp: Column) -> Column:
    """Format a timestamp as a ``yyyyMMddHHmmss`` key that sorts chronologically."""
    digits = F.year(timestamp).cast("bigint")
    for extract_part in (F.month, F.dayofmonth, F.hour, F.minute, F.second):
        digits = digits * 100 + extract_part(timestamp)
    return F.lpad(digits.cast("string"), 14, "0")


def key_date(key: Column) -> Column:
    """Extract the date from a ``time_key``."""
    return F.make_date(
        *(key.substr(*span).cast("int") for span in [(1, 4), (5, 2), (7, 2)])
    )


def is_weekend(timestamp: Column) -> Column:
    """Return true for Saturday and Sunday; false for other days and for null."""
    return F.coalesce(F.weekday(timestamp) >= 5, F.lit(False))


def calendar_parts(timestamp: Column) -> list[Column]:
    """Return the ``year``, ``month``, ``day``, ISO ``week`` and ``hour`` columns.

    ``year`` is the calendar year, so the last days of December can have week 1 with that year.
    """
    return [
        F.year(timestamp).alias("year"),
        F.month(timestamp).alias("month"),
        F.dayofmonth(timestamp).alias("day"),
        F.weekofyear(timestamp).alias("week"),
        F.hour(timestamp).alias("hour"),
    ]
