"""Per-key ordered operations (previous row, gap sessions) that stay parallel
when one key -- a heavy rider, a service account -- holds a large share of rows.

A plain window ``partitionBy(key).orderBy(ts)`` sends every row of a key to one
task.  Here each key is split into time buckets (a calendar day by default):
rows are ordered inside ``(key, bucket)`` windows, and only one summary row per
``(key, bucket)`` crosses bucket boundaries, through a window over that much
smaller summary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, key: str, order: list[str], carry: list[str],
                 bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row
    before, in ascending ``order`` (nulls first), among rows sharing ``key``.

    ``bucket`` must be monotone in ``order`` (e.g. the day of the first order
    column).  The first row of a key gets nulls.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = b.select("*", F.row_number().over(w).alias("_rn"),
                     *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    fields = list(dict.fromkeys(order + carry))
    last = (b.groupBy(key, "_bucket")
             .agg(F.max(F.struct(*fields)).alias("_last")))
    w_bucket = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(w_bucket).alias("_before"))
    joined = local.join(carried, [key, "_bucket"], "inner")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
          for c in carry])


def gap_sessions(df: DataFrame, key: str, start: str, end: str, gap_seconds: int,
                 bucket: Column, tiebreak: list[str] | None = None) -> DataFrame:
    """Assign each row the start of its gap session as ``session_start``.

    Rows of a key are taken in order of ``start`` (then ``tiebreak``).  A row
    opens a new session when it is the key's first row or starts more than
    ``gap_seconds`` after the latest ``end`` of all earlier rows; otherwise it
    joins the current session.  ``bucket`` must be monotone in ``start``.
    """
    order = [F.col(c).asc_nulls_first() for c in [start, *(tiebreak or [])]]
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    b = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    # Starts that open a session as far as their own bucket tells; they lie more than a gap apart, so they are few.
    local_end = F.max(end).over(before)
    opens = local_end.isNull() | (F.col(start) > local_end + gap)
    buckets = (b.select(key, "_bucket", end, F.when(opens, F.col(start)).alias("_opener"))
                .groupBy(key, "_bucket").agg(F.max(end).alias("_end"), F.collect_set("_opener").alias("_openers")))

    # Across buckets: drop openers that an earlier bucket's ride still covers, and carry the latest one on.
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    real = F.filter("_openers", lambda at: F.col("_carry_end").isNull() | (at > F.col("_carry_end") + gap))
    carried = (buckets.withColumn("_carry_end", F.max("_end").over(earlier)).withColumn("_openers", real)
                      .select(key, "_bucket", "_openers", F.max(F.array_max("_openers")).over(earlier).alias("_carry_open")))
    latest = F.array_max(F.filter("_openers", lambda at: at <= F.col(start)))
    return (b.join(carried, [key, "_bucket"]).withColumn("session_start", F.coalesce(latest, "_carry_open"))
             .select(*df.columns, "session_start"))


def with_time_buckets(df: DataFrame, key: str, ts: str, hot_rows: int = 1_000_000,
                      max_hot_keys: int = 1_000, name: str = "_time_bucket") -> DataFrame:
    """Add a time bucket for the ordered operators: the day of ``ts``, or the
    hour for keys holding at least ``max(hot_rows, total / max_hot_keys)``
    rows.

    Hot keys are found from per-key counts (a partial aggregation).  At most
    ``max_hot_keys`` keys can reach the threshold, which bounds the broadcast
    set.  Both bucketings are monotone in ``ts`` for a given key, as the
    operators require.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    threshold = F.greatest(F.lit(hot_rows), total / max_hot_keys)
    hot = counts.where(F.col("_rows") >= threshold).select(key, F.lit(True).alias("_hot"))
    marked = df.join(F.broadcast(hot), key, "left")
    bucket = F.when(F.col("_hot"), F.date_trunc("hour", F.col(ts))).otherwise(F.date_trunc("day", F.col(ts)))
    return marked.withColumn(name, bucket).drop("_hot")
