"""Streaming rider sessions with a 30-minute inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.operators.cleaning import same_day_ride


def rider_sessions(stream: DataFrame, gap_minutes: int = 30, lateness_days: int = 45) -> DataFrame:
    """Session windows per rider, closed by the event-time watermark: a session
    is emitted once no ride can still join it.

    A ride joins if it starts at most ``gap_minutes`` after an earlier ride
    ended, so each ride keeps its session open for its own length and the gap.
    """
    start, end = F.col("Trip_starttime"), F.col("Trip_endtime")
    rides = (stream.withWatermark("Trip_starttime", f"{lateness_days} days")
                   .where(F.col("User_Id").isNotNull() & same_day_ride(start, end)))
    length = F.greatest(F.unix_micros(end) - F.unix_micros(start), F.lit(0))
    # One microsecond more, as a session window ends before its last instant.
    gap = F.concat((length + (gap_minutes * 60_000_000 + 1)).cast("string"), F.lit(" microseconds"))
    return (rides.groupBy("User_Id", F.session_window("Trip_starttime", gap).alias("s"))
                 .agg(F.min("Trip_starttime").alias("session_start"), F.max("Trip_endtime").alias("session_end"),
                      F.count("*").alias("rides"))
                 .select("User_Id", "session_start", "session_end", "rides"))


def run_rider_sessions(stream: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    w = (rider_sessions(stream).writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()
