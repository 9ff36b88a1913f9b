"""Continuous landing of ride records, keeping the first arrival per ride id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.operators.joins import size_checked_broadcast
from ridegrid.schemas import LANDED_COLUMNS

TABLE_SCHEMA = ("Trip_Id long, User_Id long, Gender string, Year_of_Birth long, Trip_starttime timestamp, "
                "Trip_endtime timestamp, Origin_Id long, Destination_Id long, Ingested_At timestamp, batch long")


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The first landed row of each ride id; rows without an id are left out.

    Among rows with the same least ``Ingested_At`` the greatest wins, compared
    column by column with nulls lowest."""
    values = [c for c in LANDED_COLUMNS if c != "Trip_Id"]
    order = F.struct((-F.unix_micros("Ingested_At")).alias("earliness"), *values)
    return (rows.where(F.col("Trip_Id").isNotNull()).groupBy("Trip_Id").agg(F.max(order).alias("first"))
                .select("Trip_Id", *[f"first.{c}" for c in values]))


def _land_batch(table_path: str):
    def land(rows: DataFrame, batch_id: int) -> None:
        first = first_arrivals(rows).persist()
        new = first
        if batch_id > 0:
            # Only ids met again are taken out of the table, so a small batch never shuffles it.
            ids, _ = size_checked_broadcast(first.select("Trip_Id"))
            landed = rows.sparkSession.read.schema(TABLE_SCHEMA).parquet(table_path).where(F.col("batch") < batch_id)
            new = first.join(landed.select("Trip_Id").join(ids, "Trip_Id", "left_semi"), "Trip_Id", "left_anti")
        (new.unionByName(rows.where(F.col("Trip_Id").isNull()).select(*LANDED_COLUMNS))
            .write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}"))
        first.unpersist()
    return land


def land_trips(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append first arrivals to the raw ride table; later versions of a ride are dropped.

    Rows without a Trip_Id all land.  Each batch has its own folder and is
    compared with earlier batches only, so a batch that runs again after a stop
    replaces its own rows."""
    writer = stream.writeStream.foreachBatch(_land_batch(table_path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def landed_trips(spark: SparkSession, table_path: str) -> DataFrame:
    """The rides landed so far."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*LANDED_COLUMNS)
