"""Running per-route ride count and mean duration over all rides landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.rounding import hundredths, mean_from_hundredths
from ridegrid.functions.text import route_label
from ridegrid.functions.timefns import duration_minutes
from ridegrid.operators.cleaning import same_day_ride
from ridegrid.operators.joins import size_checked_broadcast


def route_running_totals(stream: DataFrame, dim: DataFrame) -> DataFrame:
    """Apply the per-row fact rules (same-day rides, duration) and the station
    joins to each arriving ride, then keep per-route count and sum of
    hundredths in the state store.  The station dimension is static and
    broadcast after a size check."""
    side, _ = size_checked_broadcast(dim.select("id", "obcn"))
    start, end = F.col("Trip_starttime"), F.col("Trip_endtime")
    kept = stream.where(same_day_ride(start, end)).withColumn("Duration_Mins", duration_minutes(start, end))
    origin = side.select(F.col("id").alias("_o"), F.col("obcn").alias("_oc"))
    dest = side.select(F.col("id").alias("_d"), F.col("obcn").alias("_dc"))
    routed = (kept.join(origin, F.col("Origin_Id") == F.col("_o"))
                  .join(dest, F.col("Destination_Id") == F.col("_d"))
                  .withColumn("Route", route_label(F.col("_oc"), F.col("_dc"))))
    return routed.groupBy("Route").agg(F.count("*").alias("rides"),
                                       F.sum(hundredths(F.col("Duration_Mins"))).alias("sum_h"))


def _write_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
    return write


def run_route_running_mean(stream: DataFrame, dim: DataFrame, updates_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Emit the routes updated by each batch; each batch's rows go to their
    own folder (rewritten if the batch is replayed)."""
    w = (route_running_totals(stream, dim).writeStream.outputMode("update")
         .foreachBatch(_write_updates(updates_path)).option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()


def current_route_means(spark: SparkSession, updates_path: str) -> DataFrame:
    """Latest totals per route (null route included) with the rounded mean."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("Route").agg(F.max(F.struct("batch_id", "rides", "sum_h")).alias("_l"))
    return latest.select("Route", F.col("_l.rides").alias("rides"),
                         mean_from_hundredths(F.col("_l.sum_h"), F.col("_l.rides")).alias("avg_mins"))
