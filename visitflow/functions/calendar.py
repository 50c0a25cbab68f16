"""Calendar parts computed from epoch seconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))


def utc_hour(seconds: Column) -> Column:
    return F.floor(F.pmod(seconds, F.lit(DAY_SECONDS)) / 3600).cast("int")


def utc_hour_start(seconds: Column) -> Column:
    """Start of the UTC hour as a timestamp."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def weekday_text(day: Column) -> Column:
    """Weekday as text, Monday '0' to Sunday '6'."""
    return F.weekday(day).cast("string")


def prediction_anchor(last_day: Column) -> Column:
    """Last day + 15 days, then + 1 calendar month (clipped to month end)."""
    return F.add_months(F.date_add(last_day, 15), 1)


def micros_day(ts: Column) -> Column:
    """UTC date of a timestamp, via its epoch microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (DAY_SECONDS * 1_000_000)).cast("int"))
