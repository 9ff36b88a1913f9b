"""Writers for the raw datasets and the published warehouse tables.

Two overwrite semantics are used on purpose:

* raw rides are written by ``year``/``month`` with *dynamic* partition
  overwrite: only the months present in a load are replaced;
* published tables are replaced *whole* on each run (static overwrite), so a
  month or station that disappeared from the input disappears from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.schemas import TRIP_MONTH

# Folder value under which Spark keeps rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitions(df: DataFrame, root: str, *keys: str) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions present
    in it.  Rows are rebalanced on the keys so each partition gets few files, with
    skewed ones split by adaptive execution.  ``df`` may read the same dataset:
    old files go when all new ones are written."""
    (df.hint("rebalance", *keys)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys)
       .parquet(root))


def write_ride_months(df: DataFrame, root: str) -> None:
    """Write raw rides partitioned by ``year`` and ``month``; months without rows in ``df`` stay."""
    write_partitions(df, root, "year", "month")


def clear_partition(like: DataFrame, root: str, **partition: int | None) -> None:
    """Replace one partition of the dataset at ``root`` by no rows; ``like`` has the dataset's columns."""
    place = "/".join(f"{name}={NULL_PARTITION if value is None else value}" for name, value in partition.items())
    like.limit(0).drop(*partition).write.mode("overwrite").parquet(f"{root}/{place}")


def write_quarantine(bad: DataFrame, loaded: DataFrame, root: str) -> None:
    """Replace the quarantined lines of the files in ``loaded`` (``file_id``) by ``bad``; other files' lines stay."""
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(root))
    # Files that had bad lines before and have none now: at most as many as the manifest lists.
    stale = (read_quarantine(bad.sparkSession, root).select("file_id").join(loaded, "file_id", "left_semi")
             .join(bad.select("file_id"), "file_id", "left_anti").distinct().collect())
    for row in stale:
        clear_partition(bad, root, file_id=row["file_id"])


QUARANTINE_SCHEMA = "file_id long, line_no long, reason string, line string"


def create_quarantine(spark: SparkSession, root: str) -> None:
    """Make an empty quarantine at ``root``; an existing one stays as it is."""
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("append").partitionBy("file_id").parquet(root)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines of all files: ``file_id, line_no, reason, line``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(root).select("file_id", "line_no", "reason", "line")


def write_snapshot(df: DataFrame, root: str) -> None:
    """Replace an unpartitioned dataset (the raw station snapshot)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(root)


def write_monthly_table(df: DataFrame, root: str, ts_col: str = "Trip_starttime", by_month: bool = False) -> None:
    """Replace a whole published table, laid out by month of ``ts_col``.

    ``by_month`` says that the rows are read from files that hold one month each, so
    they give few files without being shuffled first.
    """
    rows = df.withColumn(TRIP_MONTH, F.date_format(F.col(ts_col), "yyyy-MM"))
    ((rows if by_month else rows.hint("rebalance", TRIP_MONTH))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(TRIP_MONTH)
       .parquet(root))


def read_monthly_table(spark: SparkSession, root: str) -> DataFrame:
    """Read a table written by :func:`write_monthly_table` without its layout column."""
    return spark.read.parquet(root).drop(TRIP_MONTH)


def write_table(df: DataFrame, root: str) -> None:
    """Replace a whole unpartitioned published table."""
    write_snapshot(df, root)


def save_table(df: DataFrame, name: str, monthly_by: str | None = None, fmt: str = "parquet",
               connector: dict[str, str] | None = None) -> None:
    """Replace the whole table ``name``, stored in the format ``fmt``.

    The table is laid out by month of the ``monthly_by`` timestamp, if given.  It
    lives in the session's catalog, or behind the connector ``fmt`` if that
    connector's options are given.
    """
    if monthly_by is not None:
        df = df.withColumn(TRIP_MONTH, F.date_format(F.col(monthly_by), "yyyy-MM")).hint("rebalance", TRIP_MONTH)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if monthly_by is not None:
        writer = writer.partitionBy(TRIP_MONTH)
    if connector is None:
        writer.saveAsTable(name)
    else:
        writer.options(**connector).save(name)
