"""Documents dealt to shards of nearly equal size, copies of a text together.

Longest processing time first: groups go, largest first, to the shard with the
least load, which a heap yields.  The schedule works on a bounded number of units:
a group that is large against a shard is a unit of its own, the many small ones
are summed in hash buckets, each a unit.  Documents then look up their unit's shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.session import shared_dir

SHARDS = 24
# Units per shard: hash buckets, and at most as many single groups.
UNITS_PER_SHARD = 1024
# Slots are numbered in so many parts per shard at once.
SLOT_PARTS = 256
ROW_BYTES = 8


def longest_first(weights: list[int], shards: int) -> list[int]:
    """The shard of each weight: in descending order, always to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    place = [0] * len(weights)
    for i in sorted(range(len(weights)), key=lambda i: -weights[i]):
        load, place[i] = loads[0]
        heapq.heapreplace(loads, (load + weights[i], place[i]))
    return place


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal the rows of ``docs`` (``doc_id``, ``text``) to ``shards`` shards of nearly equal bytes.

    A row's size is its text's UTF-8 bytes plus 8.  Rows with equal texts share
    a shard; null and empty texts count as equal.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` from 0, and ``slot``, which numbers a shard's rows
    from 0 without gaps.  Repeated rows keep a slot each.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    buckets = shards * UNITS_PER_SHARD
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       F.unhex(F.sha2(text, 256)).alias("digest")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0

    groups = (rows.groupBy("digest").agg(F.sum("size").alias("weight"))
                  .withColumn("large", F.col("weight") * buckets > total)
                  .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))))
    units = (groups.groupBy(F.when(F.col("large"), F.col("digest")).alias("group"),
                            F.when(~F.col("large"), F.col("bucket")).alias("hashed"))
                   .agg(F.sum("weight").alias("weight"))
                   .orderBy("group", "hashed").collect())  # at most 2 * buckets rows
    placed = spark.createDataFrame(
        [(u["group"], u["hashed"], shard) for u, shard in zip(units, longest_first([u["weight"] for u in units], shards))],
        "digest binary, bucket long, shard int")
    single = placed.where("digest IS NOT NULL").select("digest", F.col("shard").alias("own_shard"))
    hashed = placed.where("bucket IS NOT NULL").select("bucket", "shard")
    # Both tables hold at most ``buckets`` rows, whatever the number of documents.
    dealt = (rows.join(F.broadcast(single), "digest", "left")
                 .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
                 .join(F.broadcast(hashed), "bucket", "left")
                 .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).alias("part")))

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))  # shards * SLOT_PARTS rows at most
                   .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("nth", within).join(F.broadcast(starts), ["shard", "part"])
                 .select("doc_id", "size", "text_crc32", "shard",
                         (F.col("first") + F.col("nth") - 1).cast("long").alias("slot")))


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal every document to one of 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
