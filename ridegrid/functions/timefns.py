"""Calendar and duration expressions over zone-less ride timestamps (UTC session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Signed number of calendar-date boundaries from ``start`` to ``end``."""
    return F.datediff(end, start)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` after cutting both to whole seconds."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def duration_minutes(start: Column, end: Column) -> Column:
    """Decimal minutes between whole-second timestamps, rounded half up to 2 places."""
    return F.round(whole_seconds_between(start, end) / 60, 2)


def month_start(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def next_month_start(ts: Column) -> Column:
    """First instant of the month after the one holding ``ts``."""
    return F.date_trunc("month", ts) + F.expr("INTERVAL 1 MONTH")


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (negative when ``end`` is earlier)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, floored."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def months_between_labels(later: Column, earlier: Column) -> Column:
    """Whole months from the month of ``earlier`` to the month of ``later``."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
