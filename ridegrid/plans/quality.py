"""Reports on the raw rides and the station snapshot, before any cleaning,
plus row-level repair of the raw ride table (verbatim copies, re-sent versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.timefns import calendar_days_between, floor_days_between, month_label, next_month_start
from ridegrid.operators.joins import size_checked_broadcast
from ridegrid.plans.warehouse import UTC_TRIPS_CTE
from ridegrid.schemas import LANDED_COLUMNS, RIDE_COLUMNS, STATION_COLUMNS
from ridegrid.session import fresh_run_dir
from ridegrid.sources.tables import Tables



def duration_quality_audit(trips: DataFrame) -> DataFrame:
    """Per start month: rows with missing, negative, zero, overnight and
    multi-day durations, at full timestamp precision."""
    days = calendar_days_between(F.col("Trip_starttime"), F.col("Trip_endtime"))
    return trips.groupBy(month_label(F.col("Trip_starttime")).alias("month")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("Trip_endtime").isNull()).alias("null_end"),
        F.count_if(F.col("Trip_endtime") < F.col("Trip_starttime")).alias("negative"),
        F.count_if(F.col("Trip_endtime") == F.col("Trip_starttime")).alias("zero"),
        F.count_if(days == 1).alias("overnight"),
        F.count_if(days >= 2).alias("multi_day"),
    )


def late_arrival_report(trips: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per start month: rows landing more than ``late_after_days`` after the
    month ended, and the worst delay in whole days (floored)."""
    month_end = next_month_start(F.col("Trip_starttime"))
    return (trips.where(F.col("Trip_starttime").isNotNull())
                 .groupBy(month_label(F.col("Trip_starttime")).alias("month"))
                 .agg(F.count("*").alias("rows"),
                      F.count_if(F.col("Ingested_At") > month_end + F.expr(f"INTERVAL {late_after_days} DAYS")).alias("late"),
                      F.max(floor_days_between(month_end, F.col("Ingested_At"))).alias("max_delay_days")))


def null_rate_profile(trips: DataFrame) -> DataFrame:
    """Null share of each raw ride column per start month (one aggregation,
    then an unpivot of the small per-month result)."""
    per_month = trips.groupBy(month_label(F.col("Trip_starttime")).alias("month")).agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RIDE_COLUMNS])
    long = per_month.unpivot(["month", "rows"], RIDE_COLUMNS, "column_name", "nulls")
    return long.select("month", "column_name", "rows", "nulls",
                       (F.col("nulls") / F.col("rows")).alias("share"))


def _station_ids(stations: DataFrame) -> DataFrame:
    return stations.select("id").distinct()


def orphan_station_refs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by rides but absent from the snapshot.

    Usage is aggregated per id in each role first (partial aggregation absorbs
    hot stations), then the two small results are joined and filtered against
    the snapshot's ids."""
    as_origin = (trips.where(F.col("Origin_Id").isNotNull())
                      .groupBy(F.col("Origin_Id").alias("station_id"))
                      .agg(F.count("*").alias("as_origin"), F.max(F.col("Trip_starttime")).alias("_last_o")))
    as_dest = (trips.where(F.col("Destination_Id").isNotNull())
                    .groupBy(F.col("Destination_Id").alias("station_id"))
                    .agg(F.count("*").alias("as_destination"), F.max(F.col("Trip_starttime")).alias("_last_d")))
    known, _ = size_checked_broadcast(_station_ids(stations).withColumnRenamed("id", "station_id"))
    usage = as_origin.join(as_dest, "station_id", "full_outer").join(known, "station_id", "left_anti")
    zero = F.lit(0).cast("long")
    return usage.select(
        "station_id",
        F.coalesce("as_origin", zero).alias("as_origin"),
        F.coalesce("as_destination", zero).alias("as_destination"),
        F.greatest("_last_o", "_last_d").alias("last_seen"))


def duplicate_station_report(stations: DataFrame) -> DataFrame:
    """Ids listed on more than one row, and codes held by more than one id."""
    by_id = (stations.groupBy("id")
                     .agg(F.count("*").alias("rows"),
                          F.count_distinct(F.struct(*STATION_COLUMNS)).alias("distinct_rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("value"),
                             "rows", "distinct_rows"))
    by_code = (stations.where(F.col("obcn").isNotNull())
                       .groupBy("obcn").agg(F.count_distinct("id").alias("rows"))
                       .where(F.col("rows") > 1)
                       .select(F.lit("obcn").alias("kind"), F.col("obcn").alias("value"), "rows",
                               F.lit(None).cast("long").alias("distinct_rows")))
    return by_id.unionByName(by_code)


def unused_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Snapshot ids that no ride starts or ends at."""
    used = (trips.select(F.col("Origin_Id").alias("id"))
                 .union(trips.select(F.col("Destination_Id").alias("id")))
                 .where(F.col("id").isNotNull())
                 .distinct())
    return _station_ids(stations).join(used, "id", "left_anti")


def first_departure_per_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """First and last use of each id as an origin, and whether the snapshot lists it."""
    usage = (trips.where(F.col("Origin_Id").isNotNull() & F.col("Trip_starttime").isNotNull())
                  .groupBy("Origin_Id")
                  .agg(F.min(F.col("Trip_starttime")).alias("first_start"), F.max(F.col("Trip_starttime")).alias("last_start"),
                       F.count("*").alias("rides")))
    known, _ = size_checked_broadcast(_station_ids(stations).select(F.col("id").alias("Origin_Id"),
                                                                    F.lit(True).alias("known")))
    return (usage.join(known, "Origin_Id", "left")
                 .select("Origin_Id", "first_start", "last_start", "rides",
                         F.coalesce("known", F.lit(False)).alias("known")))


def station_hourly_departures(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("Origin_Id").isNotNull() & F.col("Trip_starttime").isNotNull())
                 .groupBy("Origin_Id", F.date_trunc("hour", F.col("Trip_starttime")).alias("hour_start"))
                 .agg(F.count("*").alias("departures")))


def distinct_riders_per_station(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("Origin_Id").isNotNull())
                 .groupBy("Origin_Id")
                 .agg(F.count("*").alias("rides"), F.count_distinct("User_Id").alias("riders")))


def dedupe_trip_rows(trips: DataFrame) -> DataFrame:
    """One row per distinct landed row (all nine columns, null equal to null).
    Copies collapse in the map-side partial aggregation before any shuffle."""
    return trips.select(*LANDED_COLUMNS).distinct()


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per non-null Trip_Id: the greatest Ingested_At wins, ties go to
    the greatest row comparing columns in order (nulls lowest).

    Expressed as ``max(struct(...))`` per id, which aggregates partially on the
    map side, so merging is associative and commutative: any order or split of
    the input into batches gives the same result."""
    rest = [c for c in LANDED_COLUMNS if c != "Trip_Id"]
    order = ["Ingested_At"] + [c for c in rest if c != "Ingested_At"]
    best = (rows.where(F.col("Trip_Id").isNotNull())
                .groupBy("Trip_Id")
                .agg(F.max(F.struct(*order)).alias("_v")))
    return best.select("Trip_Id", *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*LANDED_COLUMNS)


def merge_trip_versions(existing: DataFrame | None, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` into ``existing`` by Trip_Id; returns (merged, quarantine).
    Rows without a Trip_Id are quarantined."""
    rows = incoming.select(*LANDED_COLUMNS)
    if existing is not None:
        rows = existing.select(*LANDED_COLUMNS).unionByName(rows)
    quarantine = incoming.where(F.col("Trip_Id").isNull()).select(*LANDED_COLUMNS)
    return latest_versions(rows), quarantine


def merge_trip_versions_job(spark: SparkSession, incoming: DataFrame, table_root: str | None,
                            out_root: str, quarantine_root: str) -> DataFrame:
    """Merge a batch into the table at ``table_root`` (absent on the first run)
    and write the result as a new table version at ``out_root``."""
    existing = spark.read.parquet(table_root) if table_root else None
    merged, quarantine = merge_trip_versions(existing, incoming)
    merged.write.mode("overwrite").parquet(out_root)
    quarantine.write.mode("append").parquet(quarantine_root)
    return spark.read.parquet(out_root)


# --------------------------------------------------------------------------- entry points

def run_duration_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quality_audit(Tables(spark, data_dir).trips)


def run_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_report(Tables(spark, data_dir).trips)


def run_null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_rate_profile(Tables(spark, data_dir).trips)


def run_orphan_station_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orphan_station_refs(t.trips, t.stations)


def run_duplicate_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_station_report(Tables(spark, data_dir).stations)


def run_unused_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return unused_stations(t.trips, t.stations)


def run_first_departure_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return first_departure_per_station(t.trips, t.stations)


def run_station_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hourly_departures(Tables(spark, data_dir).trips)


def run_distinct_riders_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_riders_per_station(Tables(spark, data_dir).trips)


def run_dedupe_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_trip_rows(Tables(spark, data_dir).trips)


def run_merge_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rides landed before the latest landing month, then merge that month's records into them."""
    trips = Tables(spark, data_dir).trips
    run = fresh_run_dir(spark, "merge")
    new = F.col("Ingested_At") >= trips.select(F.date_trunc("month", F.max("Ingested_At"))).scalar()
    merge_trip_versions_job(spark, trips.where(~new), None, f"{run}/rides/1", f"{run}/quarantine")
    return merge_trip_versions_job(spark, trips.where(new), f"{run}/rides/1", f"{run}/rides/2", f"{run}/quarantine")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_W = "WITH" + UTC_TRIPS_CTE

DURATION_QUALITY_AUDIT_SQL = _W + """
SELECT strftime(Trip_starttime, '%Y-%m') AS month, count(*) AS total,
       count(*) FILTER (WHERE Trip_endtime IS NULL) AS null_end,
       count(*) FILTER (WHERE Trip_endtime < Trip_starttime) AS negative,
       count(*) FILTER (WHERE Trip_endtime = Trip_starttime) AS zero,
       count(*) FILTER (WHERE CAST(Trip_endtime AS DATE) - CAST(Trip_starttime AS DATE) = 1) AS overnight,
       count(*) FILTER (WHERE CAST(Trip_endtime AS DATE) - CAST(Trip_starttime AS DATE) >= 2) AS multi_day
FROM utc_trips GROUP BY 1"""

LATE_ARRIVAL_REPORT_SQL = _W + """
SELECT month, count(*) AS rows,
       count(*) FILTER (WHERE Ingested_At > month_end + INTERVAL 14 DAY) AS late,
       max(CAST(floor((epoch_us(Ingested_At) - epoch_us(month_end)) / 86400000000.0) AS BIGINT)) AS max_delay_days
FROM (SELECT strftime(Trip_starttime, '%Y-%m') AS month,
             date_trunc('month', Trip_starttime) + INTERVAL 1 MONTH AS month_end, Ingested_At
      FROM utc_trips WHERE Trip_starttime IS NOT NULL)
GROUP BY month"""

NULL_RATE_PROFILE_SQL = _W + """,
m AS (SELECT strftime(Trip_starttime, '%Y-%m') AS month, count(*) AS rows,
             count(*) FILTER (WHERE Trip_Id IS NULL) AS Trip_Id,
             count(*) FILTER (WHERE User_Id IS NULL) AS User_Id,
             count(*) FILTER (WHERE Gender IS NULL) AS Gender,
             count(*) FILTER (WHERE Year_of_Birth IS NULL) AS Year_of_Birth,
             count(*) FILTER (WHERE Trip_starttime IS NULL) AS Trip_starttime,
             count(*) FILTER (WHERE Trip_endtime IS NULL) AS Trip_endtime,
             count(*) FILTER (WHERE Origin_Id IS NULL) AS Origin_Id,
             count(*) FILTER (WHERE Destination_Id IS NULL) AS Destination_Id
      FROM utc_trips GROUP BY 1)
SELECT month, column_name, rows, nulls, nulls / rows AS share
FROM (UNPIVOT m ON Trip_Id, User_Id, Gender, Year_of_Birth, Trip_starttime, Trip_endtime, Origin_Id,
      Destination_Id INTO NAME column_name VALUE nulls)"""

ORPHAN_STATION_REFS_SQL = _W + """,
uses AS (SELECT Origin_Id AS station_id, 1 AS o, 0 AS d, Trip_starttime FROM utc_trips WHERE Origin_Id IS NOT NULL
         UNION ALL
         SELECT Destination_Id, 0, 1, Trip_starttime FROM utc_trips WHERE Destination_Id IS NOT NULL)
SELECT station_id, CAST(sum(o) AS BIGINT) AS as_origin, CAST(sum(d) AS BIGINT) AS as_destination,
       max(Trip_starttime) AS last_seen
FROM uses WHERE station_id NOT IN (SELECT id FROM stations)
GROUP BY station_id"""

DUPLICATE_STATION_REPORT_SQL = """
SELECT 'id' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows,
       count(DISTINCT (id, name, obcn, location, latitude, longitude, status)) AS distinct_rows
FROM stations GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'obcn', obcn, count(DISTINCT id), CAST(NULL AS BIGINT)
FROM stations WHERE obcn IS NOT NULL GROUP BY obcn HAVING count(DISTINCT id) > 1"""

UNUSED_STATIONS_SQL = """
SELECT DISTINCT id FROM stations
WHERE id NOT IN (SELECT Origin_Id FROM trips WHERE Origin_Id IS NOT NULL)
  AND id NOT IN (SELECT Destination_Id FROM trips WHERE Destination_Id IS NOT NULL)"""

FIRST_DEPARTURE_PER_STATION_SQL = _W + """
SELECT Origin_Id, min(Trip_starttime) AS first_start, max(Trip_starttime) AS last_start, count(*) AS rides,
       Origin_Id IN (SELECT id FROM stations) AS known
FROM utc_trips WHERE Origin_Id IS NOT NULL AND Trip_starttime IS NOT NULL GROUP BY Origin_Id"""

STATION_HOURLY_DEPARTURES_SQL = _W + """
SELECT Origin_Id, date_trunc('hour', Trip_starttime) AS hour_start, count(*) AS departures
FROM utc_trips WHERE Origin_Id IS NOT NULL AND Trip_starttime IS NOT NULL GROUP BY 1, 2"""

DISTINCT_RIDERS_PER_STATION_SQL = """
SELECT Origin_Id, count(*) AS rides, count(DISTINCT User_Id) AS riders
FROM trips WHERE Origin_Id IS NOT NULL GROUP BY Origin_Id"""

DEDUPE_TRIP_ROWS_SQL = _W + "\nSELECT DISTINCT * FROM utc_trips"

MERGE_TRIP_VERSIONS_SQL = _W + """
SELECT Trip_Id, User_Id, Gender, Year_of_Birth, Trip_starttime, Trip_endtime, Origin_Id, Destination_Id, Ingested_At
FROM (SELECT *, row_number() OVER (PARTITION BY Trip_Id ORDER BY Ingested_At DESC NULLS LAST,
        User_Id DESC NULLS LAST, Gender DESC NULLS LAST, Year_of_Birth DESC NULLS LAST,
        Trip_starttime DESC NULLS LAST, Trip_endtime DESC NULLS LAST, Origin_Id DESC NULLS LAST,
        Destination_Id DESC NULLS LAST) AS rn
      FROM utc_trips WHERE Trip_Id IS NOT NULL)
WHERE rn = 1"""
