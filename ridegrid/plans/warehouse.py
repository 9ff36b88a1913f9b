"""The three published tables: ride fact, station dimension and rides analytics.

* ``Rides_Fact`` -- one row per kept raw ride: gender and birth year filled,
  rides ending on a later calendar day dropped, duration in minutes added.
* ``Dim_Stations`` -- the station snapshot with the name cleaned of its code.
* ``rides_analytics`` -- each fact ride whose two stations are known, with its
  directional route label and that route's mean duration over all history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import DEFAULT_STATION_NAME, route_label, station_name
from ridegrid.operators.cleaning import UNSPECIFIED_GENDER, rides_fact
from ridegrid.operators.joins import BROADCAST_ROW_LIMIT, station_roles
from ridegrid.operators.routes import with_group_mean
from ridegrid.schemas import ANALYTICS_COLUMNS, DIM_STATION_COLUMNS, RIDE_COLUMNS
from ridegrid.session import fresh_run_dir
from ridegrid.sources.sinks import read_monthly_table, write_monthly_table, write_table
from ridegrid.sources.tables import Tables

__all__ = [
    "build_rides_fact", "build_dim_stations", "build_rides_analytics", "analytics_from_raw", "routed_rides",
    "run_build_rides_fact", "run_build_dim_stations", "run_build_rides_analytics",
]


def build_rides_fact(raw: DataFrame, gender_fill: str = UNSPECIFIED_GENDER) -> DataFrame:
    """Raw rides (extra columns such as ``Ingested_At`` are ignored) -> fact rows."""
    return rides_fact(raw.select(*RIDE_COLUMNS), gender_fill)


def build_dim_stations(stations: DataFrame, fallback: str = DEFAULT_STATION_NAME) -> DataFrame:
    """Station snapshot -> dimension; one row per snapshot row, duplicates kept."""
    return (stations
            .withColumn("station_name", station_name(F.col("name"), fallback))
            .select(*DIM_STATION_COLUMNS))


def routed_rides(fact: DataFrame, dim: DataFrame, station_columns: list[str] | None = None,
                 max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """Fact rides whose two stations are known, with their ``Route`` label and
    ``origin_<c>``/``destination_<c>`` for each extra station column.  Returns
    the rides and a proven bound on the number of distinct routes."""
    columns = list(dict.fromkeys(["obcn"] + (station_columns or [])))
    joined, n_stations = station_roles(fact, dim, columns, max_broadcast_rows)
    labelled = joined.withColumn("Route", route_label(F.col("origin_obcn"), F.col("destination_obcn")))
    return labelled, n_stations * n_stations + 1


def build_rides_analytics(fact: DataFrame, dim: DataFrame,
                          max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Fact rides joined to their origin and destination stations, labelled with
    their route and given the route's exact mean duration.

    Route means are grouped by label, so stations sharing a code share routes
    and all null routes form one group.  The number of distinct routes is at
    most (station rows)^2 + 1, which bounds the broadcast route statistics.
    """
    labelled, max_routes = routed_rides(fact, dim, None, max_broadcast_rows)
    with_mean = with_group_mean(labelled, "Route", "Duration_Mins", "Avg_Ride_Duration_By_Route",
                                max_groups=max_routes)
    return with_mean.select(*ANALYTICS_COLUMNS)


def analytics_from_raw(raw: DataFrame, stations: DataFrame) -> DataFrame:
    return build_rides_analytics(build_rides_fact(raw), build_dim_stations(stations))


def _published(table: DataFrame, name: str, monthly: bool = True) -> DataFrame:
    spark = table.sparkSession
    root = f"{fresh_run_dir(spark, 'published')}/{name}"
    (write_monthly_table if monthly else write_table)(table, root)
    return (read_monthly_table(spark, root) if monthly else spark.read.parquet(root)).select(*table.columns)


def run_build_rides_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ride fact from the landed ``trips`` table under a fresh run folder and read it back."""
    return _published(build_rides_fact(Tables(spark, data_dir).trips), "rides_fact")


def run_build_dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station dimension from the ``stations`` snapshot under a fresh run folder and read it back."""
    return _published(build_dim_stations(Tables(spark, data_dir).stations), "dim_stations", monthly=False)


def run_build_rides_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rides with route and route mean under a fresh run folder and read them back."""
    t = Tables(spark, data_dir)
    return _published(analytics_from_raw(t.trips, t.stations), "rides_analytics")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the three tables hold.  ``trips`` and
# ``stations`` are views over the landed Parquet tables; their timestamps are
# zone-adjusted and are read back as UTC wall-clock values.

UTC_TRIPS_CTE = """
utc_trips AS (
  SELECT Trip_Id, User_Id, Gender, Year_of_Birth,
         timezone('UTC', Trip_starttime) AS Trip_starttime,
         timezone('UTC', Trip_endtime) AS Trip_endtime,
         Origin_Id, Destination_Id,
         timezone('UTC', Ingested_At) AS Ingested_At
  FROM trips)"""

FACT_CTE = """
fact AS (
  SELECT Trip_Id, User_Id, coalesce(Gender, 'NOT_SPECIFIED') AS Gender,
         coalesce(Year_of_Birth,
                  (SELECT CAST(trunc(avg(Year_of_Birth)) AS BIGINT) FROM utc_trips)) AS Year_of_Birth,
         Trip_starttime, Trip_endtime, Origin_Id, Destination_Id,
         round((floor(epoch(Trip_endtime)) - floor(epoch(Trip_starttime))) / 60, 2) AS Duration_Mins
  FROM utc_trips
  WHERE Trip_starttime IS NOT NULL AND Trip_endtime IS NOT NULL
    AND CAST(Trip_endtime AS DATE) - CAST(Trip_starttime AS DATE) < 1)"""

DIM_CTE = r"""
dim AS (
  SELECT id,
         CASE WHEN regexp_extract(name, '^\((.*?)\)\s*(.*)$', 2) = ''
              THEN 'Juan Manuel / C.General Coronado'
              ELSE regexp_extract(name, '^\((.*?)\)\s*(.*)$', 2) END AS station_name,
         obcn, location, latitude, longitude, status
  FROM stations)"""

ANALYTICS_CTE = """
routed AS (
  SELECT f.*, o.obcn || ' to ' || d.obcn AS Route
  FROM fact f JOIN dim o ON f.Origin_Id = o.id JOIN dim d ON f.Destination_Id = d.id),
route_sums AS (
  SELECT *, sum(CAST(round(Duration_Mins * 100) AS BIGINT)) OVER (PARTITION BY Route) AS s_h,
            count(Duration_Mins) OVER (PARTITION BY Route) AS n_h
  FROM routed),
analytics AS (
  SELECT Trip_Id, User_Id, Gender, Year_of_Birth, Trip_starttime, Trip_endtime, Origin_Id,
         Destination_Id, Duration_Mins, Route,
         CAST(sign(s_h) AS BIGINT) * ((2 * abs(s_h) + n_h) // (2 * n_h)) / CAST(100 AS DOUBLE)
           AS Avg_Ride_Duration_By_Route
  FROM route_sums)"""

FACT_PREFIX = "WITH" + UTC_TRIPS_CTE + "," + FACT_CTE
ANALYTICS_PREFIX = FACT_PREFIX + "," + DIM_CTE + "," + ANALYTICS_CTE

RIDES_FACT_SQL = FACT_PREFIX + "\nSELECT * FROM fact"
DIM_STATIONS_SQL = "WITH" + DIM_CTE + "\nSELECT * FROM dim"
RIDES_ANALYTICS_SQL = ANALYTICS_PREFIX + "\nSELECT * FROM analytics"

# Exact mean of two-decimal values of column X, rounded half away from zero (DuckDB).
def exact_mean_sql(col: str) -> str:
    s = f"sum(CAST(round({col} * 100) AS BIGINT))"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) AS BIGINT) * ((2 * abs({s}) + {n}) // (2 * {n}))"
            f" / CAST(100 AS DOUBLE) END")

