"""Reproducible stratified sampling without ranking a whole stratum in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 4096


def stratified_sample(df: DataFrame, stratum: Column, sizes: DataFrame, seed: int) -> DataFrame:
    """Exactly ``k`` rows per stratum, uniform without replacement.

    ``sizes`` holds ``(_stratum, k)``.  Equal rows are numbered, and each row gets
    a seeded hash of its content and number; a stratum keeps its ``k`` rows of
    smallest hash.  A histogram of the hashes shows in which bucket the k-th row
    lies: the buckets below are kept whole, those above are never ranked, and
    ranks are taken within a bucket.  Copies are drawn independently, and the
    same seed draws the same rows however the input is partitioned.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    hashed = (copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
                    .select(*cols, stratum.alias("_stratum"), F.xxhash64(F.lit(seed), *cols, "_copy").alias("_h"))
                    .withColumn("_b", F.shiftright("_h", 52) + _BUCKETS // 2))
    below = Window.partitionBy("_stratum").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counted = (hashed.groupBy("_stratum", "_b").agg(F.count("*").alias("_n"))
                     .select("_stratum", "_b", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_before")))
    needed = (counted.join(sizes.select("_stratum", "k"), counted["_stratum"].eqNullSafe(sizes["_stratum"]))
                     .select(counted["_stratum"], "_b", (F.col("k") - F.col("_before")).alias("_need")).where("_need > 0"))
    same = hashed["_stratum"].eqNullSafe(needed["_stratum"]) & (hashed["_b"] == needed["_b"])
    rank = F.row_number().over(Window.partitionBy(hashed["_stratum"], hashed["_b"]).orderBy("_h"))
    return hashed.join(needed, same).withColumn("_rank", rank).where("_rank <= _need").select(*cols)
