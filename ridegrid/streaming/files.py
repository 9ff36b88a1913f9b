"""Ingest monthly ride files as they are published, each file exactly once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridegrid.schemas import RAW_RIDE_DATASET_COLUMNS, RAW_RIDES
from ridegrid.sources.ride_csv import bad_lines, good_rides, parse_ride_lines

ROWS_SCHEMA = T.StructType(RAW_RIDES.fields + [T.StructField("year", T.IntegerType()),
                                               T.StructField("month", T.IntegerType()),
                                               T.StructField("batch", T.LongType())])


def _ingest_batch(lines: DataFrame, rows_path: str, quarantine_path: str):
    def run(files: DataFrame, batch_id: int) -> None:
        # The ids of the files just published reach the scan of the lines as a filter.
        ids = [r["file_id"] for r in files.select("file_id").collect()]
        parsed = parse_ride_lines(files, lines.where(F.col("file_id").isin(ids))).persist(StorageLevel.MEMORY_AND_DISK)
        (good_rides(parsed).withColumn("batch", F.lit(batch_id)).hint("rebalance", "year", "month")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month", "batch").parquet(rows_path))
        bad_lines(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        parsed.unpersist()
    return run


def run_file_ingest(published: DataFrame, lines: DataFrame, rows_path: str, quarantine_path: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """``published`` streams manifest rows; each new ``file_id`` (seen ids are
    remembered in the checkpointed state) has its lines parsed by the batch
    ingest rules.  Rows are added to the ``year=/month=`` partitions, in a
    ``batch=<id>`` folder there that a batch running again replaces;
    quarantined lines go under ``batch=<id>``."""
    fresh = published.dropDuplicates(["file_id"])
    w = (fresh.writeStream.foreachBatch(_ingest_batch(lines, rows_path, quarantine_path))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()


def ingested_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    return spark.read.schema(ROWS_SCHEMA).parquet(rows_path).select(*RAW_RIDE_DATASET_COLUMNS)
