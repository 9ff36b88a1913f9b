"""Alerts for ride records that land long after their month ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.timefns import floor_days_between, next_month_start


def late_trip_alerts(stream: DataFrame, max_delay_days: int = 35) -> DataFrame:
    """Rows landing more than ``max_delay_days`` after their start month ended,
    and rows with no start.  Stateless: each row is judged on its own."""
    month_end = next_month_start(F.col("Trip_starttime"))
    late = F.col("Ingested_At") > month_end + F.expr(f"INTERVAL {max_delay_days} DAYS")
    return (stream.where(F.col("Trip_starttime").isNull() | late)
                  .select("Trip_Id", "Trip_starttime", "Ingested_At",
                          floor_days_between(month_end, F.col("Ingested_At")).alias("delay_days")))


def run_late_trip_alerts(stream: DataFrame, out_path: str, checkpoint: str, max_delay_days: int = 35,
                         trigger: dict | None = None) -> StreamingQuery:
    w = (late_trip_alerts(stream, max_delay_days).writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()
