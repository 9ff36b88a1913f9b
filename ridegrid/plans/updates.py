"""The published ride tables kept up to date from newly landed rides alone.

Two values of the published rows depend on the whole history: the birth year that fills
nulls and the mean duration of a route.  Both are means, so each load stores its own sum and
count of them; the sums of all loads give the current means without the earlier raw rides.

Both tables are laid out by month, by whether the birth year was filled in, and by load.
These layout columns are dropped on reading.  A load adds its own partitions and rewrites
those earlier ones that hold an outdated mean.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.functions.rounding import hundredths, mean_from_hundredths
from ridegrid.functions.timefns import month_label
from ridegrid.operators.cleaning import rides_fact
from ridegrid.operators.joins import broadcast_within
from ridegrid.plans.warehouse import (
    DIM_CTE, FACT_CTE, UTC_TRIPS_CTE, build_dim_stations, exact_mean_sql, routed_rides,
)
from ridegrid.schemas import ANALYTICS_COLUMNS, FACT_COLUMNS, RIDES_ANALYTICS, RIDES_FACT, RIDE_COLUMNS, TRIP_MONTH
from ridegrid.session import fresh_run_dir, pin_utc, shared_dir
from ridegrid.sources.sinks import write_partitions, write_table
from ridegrid.sources.tables import Tables

YEAR_FILLED, LOAD = "year_filled", "load"
LAYOUT = [TRIP_MONTH, YEAR_FILLED, LOAD]
LAYOUT_FIELDS = [T.StructField(TRIP_MONTH, T.StringType()), T.StructField(YEAR_FILLED, T.IntegerType()),
                 T.StructField(LOAD, T.IntegerType())]

LOADS_SCHEMA = "load int, since long, until long, done boolean"
BIRTH_YEARS_SCHEMA = "total long, n long, load int"
ROUTE_SUMS_SCHEMA = "Route string, total long, n long, load int"

FIRST_INSTANT = -2 ** 62
DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


class Load(NamedTuple):
    """Rides whose landing time, in microseconds since 1970 UTC, is in ``[since, until)``."""

    number: int
    since: int
    until: int

    def rides(self, trips: DataFrame) -> DataFrame:
        return trips.where(landed_from(self.since) & (F.col("Ingested_At") < F.timestamp_micros(F.lit(self.until))))


def landed_from(instant: int) -> Column:
    return F.lit(True) if instant == FIRST_INSTANT else F.col("Ingested_At") >= F.timestamp_micros(F.lit(instant))


class Warehouse:
    """The tables below ``root`` and what the next load needs of the earlier ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = pin_utc(spark), root

    def _read(self, place: str, schema: str | T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{place}")

    def stored_fact(self) -> DataFrame:
        return self._read("warehouse/Rides_Fact", T.StructType([*RIDES_FACT.fields, *LAYOUT_FIELDS]))

    def stored_analytics(self) -> DataFrame:
        return self._read("warehouse/rides_analytics", T.StructType([*RIDES_ANALYTICS.fields, *LAYOUT_FIELDS]))

    def fact(self) -> DataFrame:
        """The published fact rows."""
        return self.stored_fact().select(*FACT_COLUMNS)

    def analytics(self) -> DataFrame:
        """The published analytics rows."""
        return self.stored_analytics().select(*ANALYTICS_COLUMNS)

    def dim(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/warehouse/Dim_Stations")

    def last_load(self) -> tuple[Load | None, bool]:
        """The latest load and whether it was finished."""
        self.spark.createDataFrame([], LOADS_SCHEMA).write.mode("append").parquet(f"{self.root}/state/loads")
        last = self._read("state/loads", LOADS_SCHEMA).agg(F.max(F.struct("load", "done", "since", "until"))).first()[0]
        return (Load(last["load"], last["since"], last["until"]), last["done"]) if last else (None, True)

    def log(self, load: Load, done: bool) -> None:
        self.spark.createDataFrame([(*load, done)], LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/state/loads")

    def route_sums(self) -> DataFrame:
        """Published rides and their hundredths of minutes for each route and load."""
        return self._read("state/route_sums", ROUTE_SUMS_SCHEMA)

    def bring_in(self, load: Load, trips: DataFrame) -> None:
        """Add a load's rides to both tables and bring the means in earlier rows up to date.

        All it writes depends on the load and on finished ones only, so a repetition
        after a stop writes the same partitions again.
        """
        new = load.rides(trips).select(*RIDE_COLUMNS)
        number = F.lit(load.number).alias(LOAD)
        write_partitions(new.agg(F.sum("Year_of_Birth").alias("total"), F.count("Year_of_Birth").alias("n")).select("*", number),
                         f"{self.root}/state/birth_years", LOAD)
        years = self._read("state/birth_years", BIRTH_YEARS_SCHEMA)
        birth_year = F.lit(years.agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).cast("long")).first()[0]).cast("long")

        rides = rides_fact(new, birth_year=F.lit(None).cast("long"))
        filled = F.col("Year_of_Birth").isNull().cast("int")
        write_partitions(
            rides.select("*", month_label(F.col("Trip_starttime")).alias(TRIP_MONTH), filled.alias(YEAR_FILLED), number)
                 .withColumn("Year_of_Birth", F.coalesce("Year_of_Birth", birth_year)),
            f"{self.root}/warehouse/Rides_Fact", *LAYOUT)

        added, max_routes = routed_rides(self.stored_fact().where(F.col(LOAD) == load.number), self.dim())
        write_partitions(added.groupBy("Route").agg(F.sum(hundredths(F.col("Duration_Mins"))).alias("total"), F.count("*").alias("n"))
                              .select("*", number), f"{self.root}/state/route_sums", LOAD)
        means = broadcast_within(
            self.route_sums().groupBy(F.col("Route").alias("of_route"))
                .agg(mean_from_hundredths(F.sum("total"), F.sum("n")).alias("mean")), max_routes)
        of_route = F.col("Route").eqNullSafe(F.col("of_route"))
        write_partitions(added.join(means, of_route).withColumn("Avg_Ride_Duration_By_Route", F.col("mean"))
                              .select(*ANALYTICS_COLUMNS, *LAYOUT), f"{self.root}/warehouse/rides_analytics", *LAYOUT)

        self._renew("Rides_Fact", self.stored_fact().where(F.col(YEAR_FILLED) == 1), load, {"Year_of_Birth": birth_year})
        self._renew("rides_analytics", self.stored_analytics().join(means, of_route), load, {
            "Year_of_Birth": F.when(F.col(YEAR_FILLED) == 1, birth_year).otherwise(F.col("Year_of_Birth")),
            "Avg_Ride_Duration_By_Route": F.col("mean")})

    def _renew(self, name: str, rows: DataFrame, load: Load, current: dict[str, Column]) -> None:
        """Rewrite the partitions of earlier loads in which a column differs from its current value."""
        earlier = rows.where(F.col(LOAD) < load.number)
        outdated = F.lit(False)
        for column, value in current.items():
            outdated = outdated | ~F.col(column).eqNullSafe(value)
        partitions = earlier.where(outdated).select(*LAYOUT).distinct().checkpoint()
        if not partitions.isEmpty():
            columns = (FACT_COLUMNS if name == "Rides_Fact" else ANALYTICS_COLUMNS) + LAYOUT
            write_partitions(earlier.join(F.broadcast(partitions), LAYOUT, "left_semi").withColumns(current).select(*columns),
                             f"{self.root}/warehouse/{name}", *LAYOUT)
        self.spark.catalog.refreshByPath(f"{self.root}/warehouse/{name}")


def start_warehouse(spark: SparkSession, root: str, stations: DataFrame) -> Warehouse:
    """An empty warehouse below ``root`` with the station dimension that all its loads use."""
    warehouse = Warehouse(spark, root)
    write_table(build_dim_stations(stations), f"{root}/warehouse/Dim_Stations")
    return warehouse


def update_warehouse(warehouse: Warehouse, trips: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Bring in the rides that landed since the last load and before ``until`` (UTC; default: all).

    Afterwards both tables hold what a full build over all rides so far gives.  A load
    that was stopped is finished first.  Without new rides nothing changes.  Returns, for
    each route that gained rides: ``new_rides``, ``rides``, ``old_avg_mins``, ``avg_mins``.
    """
    shared_dir(warehouse.spark)
    last, finished = warehouse.last_load()
    known = last.number if last and finished else last.number - 1 if last else -1
    if not finished:
        warehouse.bring_in(last, trips)
        warehouse.log(last, done=True)
    since = last.until if last else FIRST_INSTANT
    if until is None:
        latest = trips.where(landed_from(since)).agg(F.unix_micros(F.max("Ingested_At"))).first()[0]
        end = since if latest is None else latest + 1
    else:
        end = (until.replace(tzinfo=until.tzinfo or dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if end > since:
        load = Load(last.number + 1 if last else 0, since, end)
        warehouse.log(load, done=False)
        warehouse.bring_in(load, trips)
        warehouse.log(load, done=True)
    elif last is None:
        return warehouse.spark.createDataFrame([], "Route string, new_rides long, rides long, old_avg_mins double, avg_mins double")

    before = F.col(LOAD) <= known
    old_total, old_rides = (F.coalesce(F.sum(F.when(before, F.col(c))), F.lit(0)) for c in ("total", "n"))
    return (warehouse.route_sums().groupBy("Route")
            .agg((F.sum("n") - old_rides).alias("new_rides"), F.sum("n").alias("rides"),
                 mean_from_hundredths(old_total, old_rides).alias("old_avg_mins"),
                 mean_from_hundredths(F.sum("total"), F.sum("n")).alias("avg_mins"))
            .where(F.col("new_rides") > 0))


def run_update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables from the rides landed before April 2024 under a fresh run folder, then bring in the rest."""
    t = Tables(spark, data_dir)
    warehouse = start_warehouse(spark, fresh_run_dir(spark, "updates"), t.stations)
    update_warehouse(warehouse, t.trips, DEFAULT_CUTOFF)
    return update_warehouse(warehouse, t.trips)


# Reference SQL (DuckDB): routes of all rides, with those landed before the cut-off as the earlier state.
UPDATE_WAREHOUSE_SQL = "WITH" + UTC_TRIPS_CTE + "," + FACT_CTE.replace(
    "AS Duration_Mins", "AS Duration_Mins, Ingested_At < TIMESTAMP '2024-04-01' AS old") + "," + DIM_CTE + f""",
routed AS (
  SELECT o.obcn || ' to ' || d.obcn AS Route, old, Duration_Mins, CASE WHEN old THEN Duration_Mins END AS old_mins
  FROM fact f JOIN dim o ON f.Origin_Id = o.id JOIN dim d ON f.Destination_Id = d.id)
SELECT Route, count(*) FILTER (WHERE NOT old) AS new_rides, count(*) AS rides,
       {exact_mean_sql('old_mins')} AS old_avg_mins, {exact_mean_sql('Duration_Mins')} AS avg_mins
FROM routed GROUP BY Route HAVING new_rides > 0"""
