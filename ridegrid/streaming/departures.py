"""Hourly departures per origin station, finalised once a window can no longer change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _window_end():
    return F.date_trunc("hour", F.col("Trip_starttime")) + F.expr("INTERVAL 1 HOUR")


def _on_time(lateness_days: int):
    return F.col("Ingested_At") <= _window_end() + F.expr(f"INTERVAL {lateness_days} DAYS")


def hourly_departures(stream: DataFrame, lateness_days: int = 45) -> tuple[DataFrame, DataFrame]:
    """Return (window counts, rows dropped as too late).

    A row counts toward ``[hour, hour + 1h)`` of its origin station when it
    lands at most ``lateness_days`` after the window ends.  Rows arrive in
    landing order, so once a row has landed later than that, no other can count:
    the window is emitted then, exactly once, and its state is dropped.

    A window closes by the watermark of its starts, but one ride dated in the
    future must not close windows early.  So landing times join the counts as rows
    of no station and weight 0 that carry a watermark of their own; Spark closes
    windows by the lower of the two.
    """
    usable = stream.where(F.col("Origin_Id").isNotNull() & F.col("Trip_starttime").isNotNull())
    starts = (usable.where(_on_time(lateness_days))
                    .select("Origin_Id", F.col("Trip_starttime").alias("at"), F.lit(1).alias("rides"))
                    .withWatermark("at", "0 seconds"))
    landings = (stream.select(F.lit(None).cast("long").alias("Origin_Id"), F.col("Ingested_At").alias("at"), F.lit(0).alias("rides"))
                      .withWatermark("at", f"{lateness_days} days 1 second"))
    counts = (starts.unionByName(landings)
                    .groupBy("Origin_Id", F.window("at", "1 hour").alias("w"))
                    .agg(F.sum("rides").alias("departures"))
                    .where(F.col("departures") > 0)
                    .select("Origin_Id", F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "departures"))
    dropped = usable.where(~_on_time(lateness_days)).select(
        "Trip_Id", "Origin_Id", "Trip_starttime", "Ingested_At")
    return counts, dropped


def run_hourly_departures(stream: DataFrame, out_path: str, dropped_path: str, checkpoint: str,
                          lateness_days: int = 45, trigger: dict | None = None) -> list[StreamingQuery]:
    counts, dropped = hourly_departures(stream, lateness_days)
    queries = []
    for df, path, name in ((counts, out_path, "windows"), (dropped, dropped_path, "dropped")):
        w = (df.writeStream.outputMode("append").format("parquet").option("path", path)
               .option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append((w.trigger(**trigger) if trigger else w).start())
    return queries
