"""Exact two-decimal rounding of durations and of their means.

Durations are published with two decimals.  Averaging such values in floating
point and rounding again lands on ties that different engines break
differently, so means are computed from integer hundredths instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties away from zero (not banker's rounding)."""
    return F.round(value, digits)


def hundredths(value: Column) -> Column:
    """A two-decimal double as an exact count of hundredths."""
    return F.round(value * 100).cast("long")


def mean_from_hundredths(total: Column, count: Column) -> Column:
    """Mean of values whose sum in hundredths is ``total``, rounded half away from zero.

    ``sign(S) * ((2|S| + n) div (2n)) / 100``; null when ``count`` is 0.
    """
    magnitude = F.call_function("div", 2 * F.abs(total) + count, 2 * count)
    return F.when(count > 0, F.signum(total).cast("long") * magnitude / F.lit(100.0))


def exact_mean_2dp(value: Column) -> Column:
    """Aggregate: exact mean of two-decimal values, rounded half away from zero."""
    return mean_from_hundredths(F.sum(hundredths(value)), F.count(value))
