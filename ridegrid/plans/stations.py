"""Station reports: daily flows, rankings, distances, neighbours and the
history of the station snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.geo import haversine_km, located
from ridegrid.functions.text import zone
from ridegrid.operators.history import merge_history, snapshot_diff
from ridegrid.operators.joins import station_roles
from ridegrid.operators.spatial import nearest_neighbours
from ridegrid.plans.ingest import ingest_station_file
from ridegrid.plans.warehouse import FACT_PREFIX, build_rides_fact
from ridegrid.session import fresh_run_dir
from ridegrid.sources.tables import Tables


# Dates of the two station snapshots: the older CSV and the current table.
OLD_SNAPSHOT_DATE = dt.date(2023, 9, 1)
CURRENT_SNAPSHOT_DATE = dt.date(2024, 3, 1)


def station_daily_flow(fact: DataFrame) -> DataFrame:
    """Departures (by start date) and arrivals (by end date) per station and day."""
    dep = (fact.where(F.col("Origin_Id").isNotNull())
               .groupBy(F.col("Origin_Id").alias("station_id"), F.to_date(F.col("Trip_starttime")).alias("day"))
               .agg(F.count("*").alias("departures")))
    arr = (fact.where(F.col("Destination_Id").isNotNull())
               .groupBy(F.col("Destination_Id").alias("station_id"), F.to_date(F.col("Trip_endtime")).alias("day"))
               .agg(F.count("*").alias("arrivals")))
    zero = F.lit(0).cast("long")
    both = dep.join(arr, ["station_id", "day"], "full_outer")
    d, a = F.coalesce("departures", zero), F.coalesce("arrivals", zero)
    return both.select("station_id", "day", d.alias("departures"), a.alias("arrivals"), (a - d).alias("net"))


def station_hourly_net_flow(fact: DataFrame) -> DataFrame:
    """Departures (by start hour) and arrivals (by end hour) per station and
    hour of day over the whole period, with net arrivals: when in the day a
    station fills up or empties, which times the bike moves."""
    dep = (fact.where(F.col("Origin_Id").isNotNull())
               .groupBy(F.col("Origin_Id").alias("station_id"), F.hour("Trip_starttime").alias("hour"))
               .agg(F.count("*").alias("departures")))
    arr = (fact.where(F.col("Destination_Id").isNotNull())
               .groupBy(F.col("Destination_Id").alias("station_id"), F.hour("Trip_endtime").alias("hour"))
               .agg(F.count("*").alias("arrivals")))
    zero = F.lit(0).cast("long")
    d, a = F.coalesce("departures", zero), F.coalesce("arrivals", zero)
    return (dep.join(arr, ["station_id", "hour"], "full_outer")
               .select("station_id", "hour", d.alias("departures"), a.alias("arrivals"), (a - d).alias("net")))


def station_rank_in_location(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Dense rank of each snapshot station within its zone by fact departures."""
    departures = (fact.where(F.col("Origin_Id").isNotNull())
                      .groupBy(F.col("Origin_Id").alias("id")).agg(F.count("*").alias("departures")))
    pairs = stations.select(zone(F.col("location")).alias("zone"), "id").distinct()
    counted = pairs.join(departures, "id", "left").select(
        "zone", "id", F.coalesce("departures", F.lit(0).cast("long")).alias("departures"))
    rank = F.dense_rank().over(Window.partitionBy("zone").orderBy(F.desc("departures")))
    return counted.select("zone", "id", "departures", rank.cast("int").alias("rank"))


def busiest_station_day(fact: DataFrame) -> DataFrame:
    """Per origin station, the start date(s) with most departures (ties all kept).
    Ranking runs over the (station, day) aggregate, at most one row per day."""
    per_day = (fact.where(F.col("Origin_Id").isNotNull())
                   .groupBy("Origin_Id", F.to_date(F.col("Trip_starttime")).alias("day")).agg(F.count("*").alias("departures")))
    best = F.max("departures").over(Window.partitionBy("Origin_Id"))
    return (per_day.withColumn("_best", best).where(F.col("departures") == F.col("_best"))
                   .select("Origin_Id", "day", "departures"))


def round_trip_share(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("Origin_Id").isNotNull())
                .groupBy("Origin_Id")
                .agg(F.count("*").alias("rides"),
                     F.count_if(F.col("Destination_Id") == F.col("Origin_Id")).alias("round_trips"))
                .withColumn("share", F.col("round_trips") / F.col("rides")))


def trip_distance_speed(fact: DataFrame, stations: DataFrame, max_kmh: float = 40.0,
                        still_km: float = 0.1) -> DataFrame:
    """Great-circle distance and average speed of each ride between two
    located stations; speeds above ``max_kmh`` or movement without elapsed
    time are flagged implausible."""
    joined, _ = station_roles(fact, stations, ["latitude", "longitude"])
    ok = (located(F.col("origin_latitude"), F.col("origin_longitude"))
          & located(F.col("destination_latitude"), F.col("destination_longitude")))
    dist = haversine_km(F.col("origin_latitude"), F.col("origin_longitude"),
                        F.col("destination_latitude"), F.col("destination_longitude"))
    mins = F.col("Duration_Mins")
    speed = F.when(mins > 0, F.col("distance_km") / (mins / 60))
    return (joined.where(ok)
                  .select("Trip_Id", "Origin_Id", "Destination_Id", "Duration_Mins", dist.alias("distance_km"))
                  .withColumn("speed_kmh", speed)
                  .withColumn("implausible", F.coalesce(F.col("speed_kmh") > max_kmh, F.lit(False))
                              | ((mins <= 0) & (F.col("distance_km") > still_km))))


def nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    points = (stations.where(located(F.col("latitude"), F.col("longitude")))
                      .select("id", "latitude", "longitude").distinct())
    return nearest_neighbours(points, k)


def station_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    return snapshot_diff(old, new)


def station_history_scd2(snapshots: list[tuple[DataFrame, dt.date]]) -> DataFrame:
    """History of station versions from dated snapshots, merged oldest first."""
    history = None
    for snapshot, as_of in sorted(snapshots, key=lambda s: s[1]):
        history = merge_history(history, snapshot, as_of)
    return history


def merge_station_history_job(spark: SparkSession, snapshot: DataFrame, as_of: dt.date, table_root: str | None,
                              out_root: str) -> DataFrame:
    """Merge a dated snapshot into the history stored at ``table_root`` (absent
    on the first run) and store the result as a new table version at ``out_root``."""
    history = spark.read.parquet(table_root) if table_root else None
    merge_history(history, snapshot, as_of).write.mode("overwrite").parquet(out_root)
    return spark.read.parquet(out_root)


# --------------------------------------------------------------------------- entry points

def _fact(spark, data_dir):
    return build_rides_fact(Tables(spark, data_dir).trips)


def run_station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_flow(_fact(spark, data_dir))


def run_station_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hourly_net_flow(_fact(spark, data_dir))


def run_station_rank_in_location(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return station_rank_in_location(build_rides_fact(t.trips), t.stations)


def run_busiest_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_station_day(_fact(spark, data_dir))


def run_round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trip_share(_fact(spark, data_dir))


def run_trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trip_distance_speed(build_rides_fact(t.trips), t.stations)


def run_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_stations(Tables(spark, data_dir).stations)


def run_station_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    old, _ = ingest_station_file(t.station_lines)
    return station_snapshot_diff(old, t.stations)


def run_station_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the older snapshot as the first history, then merge the current stations into it."""
    t = Tables(spark, data_dir)
    run = fresh_run_dir(spark, "station-history")
    old, _ = ingest_station_file(t.station_lines)
    merge_station_history_job(spark, old, OLD_SNAPSHOT_DATE, None, f"{run}/1")
    return merge_station_history_job(spark, t.stations, CURRENT_SNAPSHOT_DATE, f"{run}/1", f"{run}/2")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STATION_DAILY_FLOW_SQL = FACT_PREFIX + """,
dep AS (SELECT Origin_Id AS station_id, CAST(Trip_starttime AS DATE) AS day, count(*) AS departures
        FROM fact WHERE Origin_Id IS NOT NULL GROUP BY 1, 2),
arr AS (SELECT Destination_Id AS station_id, CAST(Trip_endtime AS DATE) AS day, count(*) AS arrivals
        FROM fact WHERE Destination_Id IS NOT NULL GROUP BY 1, 2)
SELECT station_id, day, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net
FROM dep FULL OUTER JOIN arr USING (station_id, day)"""

STATION_HOURLY_NET_FLOW_SQL = FACT_PREFIX + """,
dep AS (SELECT Origin_Id AS station_id, CAST(hour(Trip_starttime) AS INTEGER) AS hour, count(*) AS departures
        FROM fact WHERE Origin_Id IS NOT NULL GROUP BY 1, 2),
arr AS (SELECT Destination_Id AS station_id, CAST(hour(Trip_endtime) AS INTEGER) AS hour, count(*) AS arrivals
        FROM fact WHERE Destination_Id IS NOT NULL GROUP BY 1, 2)
SELECT station_id, hour, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net
FROM dep FULL OUTER JOIN arr USING (station_id, hour)"""

STATION_RANK_IN_LOCATION_SQL = FACT_PREFIX + r""",
dep AS (SELECT Origin_Id AS id, count(*) AS departures FROM fact WHERE Origin_Id IS NOT NULL GROUP BY 1),
pairs AS (SELECT DISTINCT upper(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS zone, id FROM stations)
SELECT zone, id, coalesce(departures, 0) AS departures,
       CAST(dense_rank() OVER (PARTITION BY zone ORDER BY coalesce(departures, 0) DESC) AS INTEGER) AS rank
FROM pairs LEFT JOIN dep USING (id)"""

BUSIEST_STATION_DAY_SQL = FACT_PREFIX + """
SELECT Origin_Id, day, departures FROM (
  SELECT *, max(departures) OVER (PARTITION BY Origin_Id) AS best FROM (
    SELECT Origin_Id, CAST(Trip_starttime AS DATE) AS day, count(*) AS departures
    FROM fact WHERE Origin_Id IS NOT NULL GROUP BY 1, 2))
WHERE departures = best"""

ROUND_TRIP_SHARE_SQL = FACT_PREFIX + """
SELECT Origin_Id, count(*) AS rides, count(*) FILTER (WHERE Destination_Id = Origin_Id) AS round_trips,
       count(*) FILTER (WHERE Destination_Id = Origin_Id) / count(*) AS share
FROM fact WHERE Origin_Id IS NOT NULL GROUP BY Origin_Id"""

_HAVERSINE = """2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({la2}) - radians({la1})) / 2), 2)
       + cos(radians({la1})) * cos(radians({la2})) * pow(sin((radians({lo2}) - radians({lo1})) / 2), 2))))"""

TRIP_DISTANCE_SPEED_SQL = FACT_PREFIX + """
SELECT Trip_Id, Origin_Id, Destination_Id, Duration_Mins, distance_km,
       CASE WHEN Duration_Mins > 0 THEN distance_km / (Duration_Mins / 60) END AS speed_kmh,
       coalesce(CASE WHEN Duration_Mins > 0 THEN distance_km / (Duration_Mins / 60) END > 40, false)
         OR (Duration_Mins <= 0 AND distance_km > 0.1) AS implausible
FROM (SELECT f.*, """ + _HAVERSINE.format(la1="o.latitude", lo1="o.longitude", la2="d.latitude",
                                           lo2="d.longitude") + """ AS distance_km
      FROM fact f JOIN stations o ON f.Origin_Id = o.id JOIN stations d ON f.Destination_Id = d.id
      WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND NOT (o.latitude = 0 AND o.longitude = 0)
        AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL AND NOT (d.latitude = 0 AND d.longitude = 0))"""

NEAREST_STATIONS_SQL = """
WITH p AS (SELECT DISTINCT id, latitude, longitude FROM stations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
d AS (SELECT a.id, a.latitude, a.longitude, b.id AS neighbor_id, """ + _HAVERSINE.format(
    la1="a.latitude", lo1="a.longitude", la2="b.latitude", lo2="b.longitude") + """ AS distance_km
      FROM p a JOIN p b ON a.id <> b.id)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY id, latitude, longitude ORDER BY distance_km) AS INTEGER)
               AS rank FROM d) WHERE rank <= 3"""
