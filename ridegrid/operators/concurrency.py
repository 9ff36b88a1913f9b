"""How many intervals are open at a time: sweep lines over start/end events.

Each interval ``[start, end)`` becomes a +1 event at its start and a -1 event
at its end.  Events are first summed per instant (partial aggregation), then
running totals are taken inside hour segments, with each segment's opening
level carried from a running sum over the per-hour totals -- a table with one
row per hour of the covered period, however many rides there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ceil_hour(ts):
    """Smallest whole hour at or after ``ts``."""
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def open_at_hours(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Number of intervals with ``start <= h < end`` for every whole hour ``h``
    from the earliest start (truncated) through the latest end.

    Per-hour deltas (+1 at the first whole hour at or after a start, -1 at
    the first at or after an end) are summed within each day, and each day
    starts from the total of all earlier days, taken from a per-day table.
    """
    deltas = (intervals.select(ceil_hour(F.col(start)).alias("h"), F.lit(1).alias("d"))
              .unionByName(intervals.select(ceil_hour(F.col(end)).alias("h"), F.lit(-1).alias("d")))
              .groupBy("h").agg(F.sum("d").alias("d")))
    bounds = intervals.agg(F.date_trunc("hour", F.min(start)).alias("lo"),
                           F.date_trunc("hour", F.max(end)).alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    filled = (hours.join(deltas, hours.hour_start == deltas.h, "left")
                   .select("hour_start", F.to_date("hour_start").alias("day"),
                           F.coalesce("d", F.lit(0)).cast("long").alias("d")))
    per_day = filled.groupBy("day").agg(F.sum("d").alias("dd"))
    carry = per_day.select("day", F.coalesce(F.sum("dd").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carry"))
    within = Window.partitionBy("day").orderBy("hour_start").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    return (filled.join(carry, "day")
                  .select("hour_start", (F.col("carry") + F.sum("d").over(within)).cast("long").alias("in_progress")))


def daily_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per calendar date, the largest number of open intervals at one instant
    of the date and the earliest instant reaching it."""
    events = (intervals.select(F.col(start).alias("t"), F.lit(1).alias("d"))
              .unionByName(intervals.select(F.col(end).alias("t"), F.lit(-1).alias("d")))
              .groupBy("t").agg(F.sum("d").alias("d")))
    seg = events.withColumn("h", F.date_trunc("hour", "t"))
    per_hour = seg.groupBy("h").agg(F.sum("d").alias("hd"))
    carry = per_hour.select("h", F.coalesce(F.sum("hd").over(
        Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carry"))
    inside = Window.partitionBy("h").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (seg.join(carry, "h")
                 .select("t", (F.col("carry") + F.sum("d").over(inside)).alias("level")))
    # Level at midnight, carried in from earlier dates.
    day_totals = (events.groupBy(F.to_date("t").alias("day")).agg(F.sum("d").alias("dd")))
    midnight = day_totals.select(
        "day", F.coalesce(F.sum("dd").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("level"))
    candidates = (levels.select(F.to_date("t").alias("day"), "level", "t")
                  .unionByName(midnight.select("day", "level", F.col("day").cast("timestamp").alias("t"))))
    best = (candidates.groupBy("day")
                      .agg(F.max(F.struct(F.col("level"), (-F.unix_micros("t")).alias("neg"))).alias("_b")))
    return (best.where(F.col("_b.level") > 0)
                .select("day", F.col("_b.level").cast("long").alias("peak"),
                        F.timestamp_micros(-F.col("_b.neg")).alias("peak_at")))
