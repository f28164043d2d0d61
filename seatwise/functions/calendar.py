"""UTC calendar buckets. The session zone is pinned to UTC by the readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def iso_year(ts: Column) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts).cast("int")


def iso_weekday(ts: Column) -> Column:
    """1 = Monday to 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact elapsed hours between two instants, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
