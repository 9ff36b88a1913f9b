"""Frequent values found with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float, k: int = 10_000) -> DataFrame:
    """Values of ``key`` that hold more than about ``min_share`` of its non-null rows.

    Each task summarises its rows in a sketch of at most ``k`` counters, and
    the sketches are merged.  Returns ``key``, ``est_rows`` and ``share``.
    """
    most = int(1 / (0.95 * min_share)) + 1  # no more values than this can reach the share
    summary = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {most}, {max(k, most)})").alias("top"), F.count("*").alias("n"))
    share = F.col("est_rows") / F.col("n")
    return (summary.select("n", F.inline("top").alias("item", "est_rows"))
                   .select(F.col("item").alias(key), F.col("est_rows").cast("long").alias("est_rows"), share.alias("share"))
                   .where(F.col("share") > 0.95 * min_share))
