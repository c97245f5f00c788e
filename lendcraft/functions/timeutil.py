"""UTC calendar buckets computed from epoch microseconds.

Spark renders and truncates timestamps in the session time zone. Reports here
are defined on UTC calendar days, months and hours, so these helpers bucket the
instant itself and give the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def utc_midnight_after(day: str) -> Column:
    """The instant at which UTC day ``day`` (``YYYY-MM-DD``) ends."""
    return F.timestamp_micros(
        (F.unix_date(F.lit(day).cast("date")) + F.lit(1)).cast("long") * F.lit(MICROS_PER_DAY)
    )
