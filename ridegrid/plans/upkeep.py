"""Upkeep of the warehouse: erasing riders, accounting for every ride, and how figures changed after late records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.rounding import exact_mean_2dp
from ridegrid.functions.timefns import calendar_days_between, duration_minutes, month_label, next_month_start
from ridegrid.operators.cleaning import same_day_ride
from ridegrid.operators.joins import BROADCAST_ROW_LIMIT
from ridegrid.plans.ingest import read_raw_rides
from ridegrid.plans.warehouse import (
    ANALYTICS_PREFIX, UTC_TRIPS_CTE, build_dim_stations, build_rides_analytics, build_rides_fact,
    exact_mean_sql, run_build_rides_analytics, run_build_rides_fact,
)
from ridegrid.schemas import LANDED_COLUMNS, RAW_RIDE_DATASET_COLUMNS, RIDE_COLUMNS
from ridegrid.session import fresh_run_dir, shared_dir
from ridegrid.sources.csv_lines import csv_fields, parse_integer
from ridegrid.sources.sinks import (
    clear_partition, create_quarantine, read_monthly_table, read_quarantine, write_monthly_table, write_quarantine, write_ride_months,
)
from ridegrid.sources.tables import Tables


# --------------------------------------------------------------------------- erasing riders

def publish_rides(spark: SparkSession, root: str, stations: DataFrame) -> DataFrame:
    """Rebuild the fact and analytics tables under ``root`` from its raw rides; returns the analytics rows."""
    fact, analytics = f"{root}/warehouse/Rides_Fact", f"{root}/warehouse/rides_analytics"
    write_monthly_table(build_rides_fact(read_raw_rides(spark, f"{root}/raw/rides")), fact, by_month=True)
    # Up to this many stations, they and the route means are broadcast, so rides aren't moved between tasks.
    few_stations = stations.count() ** 2 < BROADCAST_ROW_LIMIT
    write_monthly_table(build_rides_analytics(read_monthly_table(spark, fact), build_dim_stations(stations)), analytics,
                        by_month=few_stations)
    return read_monthly_table(spark, analytics)


def erase_rejected_lines(spark: SparkSession, quarantine_root: str, riders: DataFrame) -> None:
    """Delete the quarantined lines that carry the id of one of ``riders`` in any field.

    A rejected line may have fields missing or out of place, so all of them count.
    """
    lines = read_quarantine(spark, quarantine_root)
    ids = F.explode(F.transform(csv_fields(F.col("line")), lambda field: parse_integer(field))).alias("User_Id")
    carrying = (lines.select("file_id", "line_no", ids).join(riders, "User_Id", "left_semi")
                     .select("file_id", "line_no").distinct().checkpoint())
    files = carrying.select("file_id").distinct()
    # The files' lines are replaced while they are read, so what stays is set aside first.
    kept = lines.join(files, "file_id", "left_semi").join(carrying, ["file_id", "line_no"], "left_anti").checkpoint()
    write_quarantine(kept, files, quarantine_root)


def erase_riders(spark: SparkSession, root: str, stations: DataFrame, riders: DataFrame) -> DataFrame:
    """Delete all rides of ``riders`` (``User_Id``) from the tables under ``root``.

    Only months that hold such rides are rewritten in the raw rides, and only files
    with such lines in the quarantine, if there is one.  The fact
    and analytics tables are always rebuilt, as means over all rides change; so a
    rerun also completes a run that was stopped half-way.  Rides without a rider
    stay.  Returns the analytics rows.
    """
    shared_dir(spark)  # checkpoints need the shared folder
    raw_root = f"{root}/raw/rides"
    raw = read_raw_rides(spark, raw_root)
    riders = riders.select("User_Id").distinct().checkpoint()
    gone = riders.withColumn("gone", F.lit(True))
    months = (raw.select("year", "month", "User_Id").join(gone, "User_Id", "left").groupBy("year", "month")
                 .agg(F.count("gone").alias("gone"), F.count("*").alias("rides")).where("gone > 0").collect())
    if months:
        touched = reduce(or_, [F.col("year").eqNullSafe(m["year"]) & F.col("month").eqNullSafe(m["month"]) for m in months])
        # The write keeps the months' files until all new ones are written, so it may read them.
        write_ride_months(raw.where(touched).join(riders, "User_Id", "left_anti").select(*RAW_RIDE_DATASET_COLUMNS), raw_root)
        for m in months:
            if m["gone"] == m["rides"]:
                clear_partition(raw, raw_root, year=m["year"], month=m["month"])
        spark.catalog.refreshByPath(raw_root)
    create_quarantine(spark, f"{root}/quarantine/rides")
    erase_rejected_lines(spark, f"{root}/quarantine/rides", riders)
    return publish_rides(spark, root, stations)


def busiest_rider(trips: DataFrame) -> DataFrame:
    """The rider with the most rows, the smallest id on a tie."""
    return (trips.where(F.col("User_Id").isNotNull()).groupBy("User_Id").agg(F.count("*").alias("n"))
                 .orderBy(F.desc("n"), "User_Id").limit(1).select("User_Id"))


def run_erase_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed rides under a fresh run folder, publish them, then erase the busiest rider."""
    t = Tables(spark, data_dir)
    root = fresh_run_dir(spark, "erasure")
    write_ride_months(t.trips.select(*RIDE_COLUMNS, F.year("Trip_starttime").alias("year"),
                                     F.month("Trip_starttime").alias("month")), f"{root}/raw/rides")
    publish_rides(spark, root, t.stations)
    return erase_riders(spark, root, t.stations, busiest_rider(t.trips))


# --------------------------------------------------------------------------- accounting for every ride

def reconcile_warehouse(raw: DataFrame, stations: DataFrame, fact: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per start month, the raw rides and what each step towards the published table drops or multiplies.

    Reading the result fails, naming the month, if the steps don't explain the
    number of rows in ``fact`` or ``analytics``.
    """
    month = month_label(F.col("Trip_starttime")).alias("month")
    start, end = F.col("Trip_starttime"), F.col("Trip_endtime")
    landed = raw.groupBy(month).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(start.isNull() | end.isNull()).alias("no_time"),
        F.count_if(calendar_days_between(start, end) > 0).alias("overnight"))
    listed = stations.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("times"))
    pairs = (fact.groupBy(month, "Origin_Id", "Destination_Id").agg(F.count("*").alias("n"))
                 .join(listed.select(F.col("id").alias("Origin_Id"), F.col("times").alias("o")), "Origin_Id", "left")
                 .join(listed.select(F.col("id").alias("Destination_Id"), F.col("times").alias("d")), "Destination_Id", "left"))
    copies = F.col("o") * F.col("d")  # null if a station is unknown
    kept = pairs.groupBy("month").agg(
        F.sum("n").alias("fact_rows"),
        F.sum(F.when(copies.isNull(), F.col("n")).otherwise(0)).alias("no_station"),
        F.sum(F.coalesce(F.col("n") * (copies - 1), F.lit(0))).alias("extra_rows"))
    published = analytics.groupBy(month).agg(F.count("*").alias("published_rows"))
    counts = ["raw_rows", "no_time", "overnight", "fact_rows", "no_station", "extra_rows", "published_rows"]
    report = (landed.unionByName(kept, allowMissingColumns=True).unionByName(published, allowMissingColumns=True)
                    .groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]))
    explained = ((F.col("raw_rows") == F.col("no_time") + F.col("overnight") + F.col("fact_rows"))
                 & (F.col("published_rows") == F.col("fact_rows") - F.col("no_station") + F.col("extra_rows")))
    fault = F.raise_error(F.concat(F.lit("rides unaccounted for in month "), F.coalesce("month", F.lit("null"))))
    return report.where(F.when(explained, True).otherwise(fault.cast("boolean")))


def run_reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and analytics tables and account for every landed ride in them."""
    t = Tables(spark, data_dir)
    return reconcile_warehouse(t.trips, t.stations, run_build_rides_fact(spark, data_dir),
                               run_build_rides_analytics(spark, data_dir))


# --------------------------------------------------------------------------- restated months

def monthly_restatement(trips: DataFrame, days: int = 14) -> DataFrame:
    """Each month's rides as first reported, ``days`` after its end, against those known now.

    A report holds the latest version of each ride id that had landed by then.  A
    version is in its month's first report if it had landed in time and the next
    version had not, so one ordered pass over each id's versions serves all months.
    """
    rest = [c for c in LANDED_COLUMNS if c not in ("Trip_Id", "Ingested_At")]
    versions = (trips.where(F.col("Trip_Id").isNotNull()).groupBy("Trip_Id", "Ingested_At")
                     .agg(F.max(F.struct(*rest)).alias("ride")))
    start, end = F.col("ride.Trip_starttime"), F.col("ride.Trip_endtime")
    following = F.lead("Ingested_At").over(Window.partitionBy("Trip_Id").orderBy("Ingested_At"))
    reported = next_month_start(start) + F.make_dt_interval(days=F.lit(days))
    now = F.col("following").isNull()
    first = (F.col("Ingested_At") <= reported) & (now | (F.col("following") > reported))
    rides = (versions.withColumn("following", following).where(same_day_ride(start, end) & (now | first))
                     .groupBy(month_label(start).alias("month"), "Trip_Id")
                     .agg(F.max(F.when(first, F.col("ride"))).alias("old"), F.max(F.when(now, F.col("ride"))).alias("new")))

    def minutes(ride: str):
        return exact_mean_2dp(duration_minutes(F.col(f"{ride}.Trip_starttime"), F.col(f"{ride}.Trip_endtime")))

    old, new = F.col("old"), F.col("new")
    return rides.groupBy("month").agg(
        F.count("old").alias("first_rides"), F.count("new").alias("rides"),
        minutes("old").alias("first_avg_mins"), minutes("new").alias("avg_mins"),
        F.count_if(old.isNull()).alias("added"), F.count_if(new.isNull()).alias("removed"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("corrected"))


def run_monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's ride figures changed since two weeks after its end."""
    return monthly_restatement(Tables(spark, data_dir).trips)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ERASE_RIDERS_SQL = ANALYTICS_PREFIX.replace("FROM trips)", """FROM trips
  WHERE User_Id IS DISTINCT FROM (SELECT User_Id FROM trips WHERE User_Id IS NOT NULL
                                  GROUP BY 1 ORDER BY count(*) DESC, User_Id LIMIT 1))""") + "\nSELECT * FROM analytics"

RECONCILE_WAREHOUSE_SQL = ANALYTICS_PREFIX + """,
months AS (SELECT DISTINCT strftime(Trip_starttime, '%Y-%m') AS month FROM utc_trips),
raw_counts AS (
  SELECT strftime(Trip_starttime, '%Y-%m') AS month, count(*) AS raw_rows,
         count(*) FILTER (WHERE Trip_starttime IS NULL OR Trip_endtime IS NULL) AS no_time,
         count(*) FILTER (WHERE CAST(Trip_endtime AS DATE) > CAST(Trip_starttime AS DATE)) AS overnight
  FROM utc_trips GROUP BY 1),
fact_counts AS (
  SELECT strftime(Trip_starttime, '%Y-%m') AS month, count(*) AS fact_rows,
         count(*) FILTER (WHERE NOT (coalesce(Origin_Id IN (SELECT id FROM stations), false)
                                     AND coalesce(Destination_Id IN (SELECT id FROM stations), false))) AS no_station
  FROM fact GROUP BY 1),
published AS (SELECT strftime(Trip_starttime, '%Y-%m') AS month, count(*) AS published_rows FROM analytics GROUP BY 1)
SELECT m.month, raw_rows, no_time, overnight, coalesce(fact_rows, 0) AS fact_rows, coalesce(no_station, 0) AS no_station,
       coalesce(published_rows, 0) - (coalesce(fact_rows, 0) - coalesce(no_station, 0)) AS extra_rows,
       coalesce(published_rows, 0) AS published_rows
FROM months m JOIN raw_counts r ON m.month IS NOT DISTINCT FROM r.month
LEFT JOIN fact_counts f ON m.month = f.month LEFT JOIN published p ON m.month = p.month"""

MONTHLY_RESTATEMENT_SQL = "WITH" + UTC_TRIPS_CTE + f""",
months AS (SELECT DISTINCT date_trunc('month', Trip_starttime) AS m FROM utc_trips WHERE Trip_starttime IS NOT NULL),
known AS (
  SELECT m, true AS early, t.* FROM months JOIN utc_trips t ON Ingested_At <= m + INTERVAL 1 MONTH + INTERVAL 14 DAY
  UNION ALL SELECT m, false AS early, t.* FROM months, utc_trips t),
merged AS (
  SELECT * FROM known WHERE Trip_Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m, early, Trip_Id ORDER BY Ingested_At DESC,
    User_Id DESC NULLS LAST, Gender DESC NULLS LAST, Year_of_Birth DESC NULLS LAST, Trip_starttime DESC NULLS LAST,
    Trip_endtime DESC NULLS LAST, Origin_Id DESC NULLS LAST, Destination_Id DESC NULLS LAST) = 1),
kept AS (
  SELECT m, early, Trip_Id, round((floor(epoch(Trip_endtime)) - floor(epoch(Trip_starttime))) / 60, 2) AS mins,
         row(User_Id, Gender, Year_of_Birth, Trip_starttime, Trip_endtime, Origin_Id, Destination_Id) AS ride
  FROM merged WHERE date_trunc('month', Trip_starttime) = m
    AND CAST(Trip_endtime AS DATE) - CAST(Trip_starttime AS DATE) < 1),
paired AS (
  SELECT coalesce(o.m, n.m) AS m, o.Trip_Id AS old_id, n.Trip_Id AS new_id, o.mins AS old_mins, n.mins AS new_mins,
         o.ride::VARCHAR IS DISTINCT FROM n.ride::VARCHAR AS differs
  FROM (SELECT * FROM kept WHERE early) o FULL JOIN (SELECT * FROM kept WHERE NOT early) n
    ON o.m = n.m AND o.Trip_Id = n.Trip_Id)
SELECT strftime(m, '%Y-%m') AS month, count(old_id) AS first_rides, count(new_id) AS rides,
       {exact_mean_sql('old_mins')} AS first_avg_mins, {exact_mean_sql('new_mins')} AS avg_mins,
       count(*) FILTER (WHERE old_id IS NULL) AS added, count(*) FILTER (WHERE new_id IS NULL) AS removed,
       count(*) FILTER (WHERE old_id IS NOT NULL AND new_id IS NOT NULL AND differs) AS corrected
FROM paired GROUP BY m"""
