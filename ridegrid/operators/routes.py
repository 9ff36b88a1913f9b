"""Route-level statistics attached back to every ride."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.rounding import exact_mean_2dp
from ridegrid.operators.joins import broadcast_within


def with_group_mean(df: DataFrame, key: str, value: str, out: str, max_groups: int) -> DataFrame:
    """Add the exact two-decimal mean of ``value`` over all rows sharing ``key``
    (null keys form one group).

    Rather than a window partitioned by ``key`` -- which sends a whole hot group
    to one task -- the means are computed by a partially aggregated group-by and
    joined back null-safely.  ``max_groups`` is a proven bound on the number of
    groups; the statistics are broadcast only when it is small enough.
    """
    stats = (df.groupBy(F.col(key).alias("_group_key"))
               .agg(exact_mean_2dp(F.col(value)).alias(out)))
    stats = broadcast_within(stats, max_groups)
    return (df.join(stats, F.col(key).eqNullSafe(F.col("_group_key")), "inner")
              .drop("_group_key"))
