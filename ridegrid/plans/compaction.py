"""Merging of the small files that repeated loads leave in the raw ride dataset.

Partitions are first merged into a copy beside the dataset, and the copy is compared with
them.  A log then says that the copy holds their rows, until the dataset itself has been
rewritten from it.  So at any moment :func:`read_rides_safely` finds every row once, and a
rerun after a stop completes what the log shows as open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridegrid.session import pin_utc, shared_dir

FILE_BYTES = 64 << 20
# Bytes of partitions that are copied before their originals are replaced.
BYTES_AT_ONCE = 1 << 40
# One row when a copy is complete, another when its partition has been rewritten.
LOG_SCHEMA = "year int, month int, allowed long, round int, closed boolean"


def _read(spark: SparkSession, root: str) -> DataFrame:
    """The dataset at ``root``; its keys are integers even where all are null."""
    return spark.read.parquet(root).withColumns({key: F.col(key).cast("int") for key in ("year", "month")})


def ride_files(spark: SparkSession, root: str) -> DataFrame:
    """Per partition of the dataset at ``root``: ``row_count``, ``files`` and ``bytes``, from file metadata."""
    rows = _read(spark, root).select("year", "month", F.col("_metadata.file_path").alias("file"),
                                           F.col("_metadata.file_size").alias("size"))
    return (rows.groupBy("year", "month", "file", "size").agg(F.count("*").alias("n"))
                .groupBy("year", "month").agg(F.sum("n").alias("row_count"), F.count("*").alias("files"), F.sum("size").alias("bytes")))


def _listed(partitions: DataFrame) -> tuple[DataFrame, Column]:
    """``partitions``, one row per month, ready for a broadcast join, and the join's condition."""
    side = F.broadcast(partitions.withColumnsRenamed({"year": "of_year", "month": "of_month"}))
    return side, F.col("year").eqNullSafe(F.col("of_year")) & F.col("month").eqNullSafe(F.col("of_month"))


def _write_merged(rows: DataFrame, partitions: DataFrame, root: str, mode: str) -> None:
    """Write the rows of ``partitions``, each as at most ``allowed`` files."""
    share = F.pmod(F.xxhash64(*rows.columns), F.col("allowed"))
    (rows.join(*_listed(partitions.select("year", "month", "allowed"))).repartition("year", "month", share).select(*rows.columns)
         .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("year", "month").parquet(root))
    rows.sparkSession.catalog.refreshByPath(root)


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Number of rows and sum of row hashes of each partition, whatever the rows' order."""
    digest = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    return rows.groupBy("year", "month").agg(F.count("*").alias("n"), F.sum(digest).alias("digest"))


class Compaction:
    """Compaction of the raw rides at ``root``, with its copies and log below ``work``."""

    def __init__(self, spark: SparkSession, root: str, work: str):
        self.spark, self.root, self.copies, self.log = pin_utc(spark), root, f"{work}/copies", f"{work}/log"
        self._write_log([])  # creates the log

    def _write_log(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)

    def _read_log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log)

    def open_partitions(self) -> DataFrame:
        """Partitions whose rows are to be taken from the copy."""
        last = self._read_log().groupBy("year", "month").agg(F.max(F.struct("round", "closed", "allowed")).alias("last"))
        return last.where(~F.col("last.closed")).select("year", "month", "last.allowed", "last.round")

    def replace_open(self) -> None:
        """Rewrite the partitions that the log shows as open from their copies, and close them."""
        partitions = self.open_partitions().collect()  # one row per month
        if partitions:
            listed = self.spark.createDataFrame(partitions, "year int, month int, allowed long, round int")
            _write_merged(_read(self.spark, self.copies), listed, self.root, "dynamic")
            self._write_log([(*p, True) for p in partitions])

    def merge(self, crowded: list[Row]) -> None:
        """Copy the given partitions into few files, check the copies, then replace the originals."""
        number = (self._read_log().agg(F.max("round")).first()[0] or 0) + 1
        entries = [(p["year"], p["month"], p["allowed"], number, False) for p in crowded]
        listed = self.spark.createDataFrame(entries, LOG_SCHEMA)
        rides = _read(self.spark, self.root)
        _write_merged(rides, listed, self.copies, "static")
        originals = _fingerprints(rides.join(*_listed(listed), "left_semi"))
        changed = originals.exceptAll(_fingerprints(_read(self.spark, self.copies))).select("year", "month").collect()
        if changed:
            raise RuntimeError(f"merging would change the rows of {[tuple(p) for p in changed]}; the old files stay")
        self._write_log(entries)
        self.replace_open()


def read_rides_safely(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The raw rides at ``root``, each row once even if a compaction was stopped at any moment."""
    job = Compaction(spark, root, work)
    opened = job.open_partitions().select("year", "month")
    rides = _read(spark, root)
    if opened.isEmpty():
        return rides
    copied = _read(spark, job.copies).join(*_listed(opened), "left_semi")
    return rides.join(*_listed(opened), "left_anti").unionByName(copied)


def compact_ride_files(spark: SparkSession, root: str, work: str, bytes_at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Merge the files of each partition of the raw rides at ``root`` (``year``, ``month``) that has too many.

    A partition may keep one file and one more for each whole 64 MB; those within that
    bound stay untouched.  ``work`` is a folder of this dataset's compactions, kept
    between runs; it holds the last copies until the next run.  Returns per partition
    ``row_count``, ``files_before`` and ``files_after``.
    """
    shared_dir(spark)
    job = Compaction(spark, root, work)
    job.replace_open()
    before = ride_files(spark, root).withColumn("allowed", 1 + F.floor(F.col("bytes") / FILE_BYTES)).checkpoint()
    group, size = [], 0
    for partition in before.where("files > allowed").collect():  # one row per month
        if group and size + partition["bytes"] > bytes_at_once:
            job.merge(group)
            group, size = [], 0
        group.append(partition)
        size += partition["bytes"]
    if group:
        job.merge(group)
    after, same = _listed(ride_files(spark, root).select("year", "month", F.col("files").alias("files_after")))
    return before.join(after, same).select("year", "month", "row_count", F.col("files").alias("files_before"), "files_after")
