"""How many bikes and free docks a station needs at midnight to get through the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.plans.warehouse import FACT_PREFIX, build_rides_fact
from ridegrid.sources.tables import Tables


def station_stock_needs(fact: DataFrame, docks: DataFrame) -> DataFrame:
    """Per station and date, the bikes and free docks needed at midnight so that no ride has to wait.

    Changes are summed per instant before they are ordered, so a station's day
    has at most as many rows as the day has distinct times.
    """
    taken = fact.select(F.col("Origin_Id").alias("station_id"), F.col("Trip_starttime").alias("at"), F.lit(-1).alias("change"))
    brought = fact.select(F.col("Destination_Id").alias("station_id"), F.col("Trip_endtime").alias("at"), F.lit(1).alias("change"))
    changes = (taken.unionByName(brought).where(F.col("station_id").isNotNull())
                    .groupBy("station_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needs = (changes.withColumn("balance", F.sum("change").over(so_far)).groupBy("station_id", "day")
                    .agg(F.greatest(-F.min("balance"), F.lit(0)).cast("long").alias("bikes_needed"),
                         F.greatest(F.max("balance"), F.lit(0)).cast("long").alias("spaces_needed")))
    return (needs.join(docks.select("station_id", F.col("docks").cast("long").alias("docks")), "station_id", "left")
                 .withColumn("fits", F.col("bikes_needed") + F.col("spaces_needed") <= F.col("docks")))


def run_station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks each station needed at midnight, per day with rides, against its docks."""
    t = Tables(spark, data_dir)
    return station_stock_needs(build_rides_fact(t.trips), t.station_docks)


STATION_STOCK_NEEDS_SQL = FACT_PREFIX + """,
changes AS (
  SELECT Origin_Id AS station_id, Trip_starttime AS moment, -1 AS change FROM fact WHERE Origin_Id IS NOT NULL
  UNION ALL SELECT Destination_Id, Trip_endtime, 1 FROM fact WHERE Destination_Id IS NOT NULL),
balances AS (
  SELECT station_id, CAST(moment AS DATE) AS day,
         sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM changes),
needs AS (
  SELECT station_id, day, CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed,
         CAST(greatest(max(balance), 0) AS BIGINT) AS spaces_needed
  FROM balances GROUP BY 1, 2)
SELECT n.*, docks, bikes_needed + spaces_needed <= docks AS fits
FROM needs n LEFT JOIN station_docks d USING (station_id)"""
