"""Rider behaviour: monthly activity, age bands, gaps, sessions, chains,
retention, profiles and commuting patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.rounding import exact_mean_2dp, hundredths
from ridegrid.functions.timefns import floor_seconds_between, month_label, months_between_labels
from ridegrid.operators.ordered import gap_sessions, previous_row, with_time_buckets
from ridegrid.plans.warehouse import FACT_PREFIX, UTC_TRIPS_CTE, build_rides_fact, exact_mean_sql
from ridegrid.sources.tables import Tables



def monthly_ridership(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_label(F.col("Trip_starttime")).alias("month")).agg(
        F.count("*").alias("rides"),
        F.count_distinct("User_Id").alias("riders"),
        exact_mean_2dp(F.col("Duration_Mins")).alias("avg_mins"),
        F.count_if(F.col("Origin_Id") == F.col("Destination_Id")).alias("round_trips"))


def age_band(age: F.Column, birth_year: F.Column) -> F.Column:
    """Age band at the time of the ride."""
    return (F.when(birth_year.isNull(), "unknown")
             .when((age < 10) | (age > 100), "invalid")
             .when(age < 18, "<18").when(age < 25, "18-24").when(age < 35, "25-34")
             .when(age < 45, "35-44").when(age < 55, "45-54").when(age < 65, "55-64")
             .otherwise("65+"))


def rider_age_bands(fact: DataFrame) -> DataFrame:
    age = F.year(F.col("Trip_starttime")) - F.col("Year_of_Birth")
    return (fact.groupBy(age_band(age, F.col("Year_of_Birth")).alias("band"))
                .agg(F.count("*").alias("rides"), exact_mean_2dp(F.col("Duration_Mins")).alias("avg_mins")))


def gender_mix_by_month(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(month_label(F.col("Trip_starttime")).alias("month"), "Gender").agg(F.count("*").alias("rides"))
    month_total = F.sum("rides").over(Window.partitionBy("month"))
    return per.select("month", "Gender", "rides", (F.col("rides") / month_total).alias("share"))


def user_trip_gaps(trips: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Each raw ride with the same rider's previous ride (by start, Trip_Id
    nulls first, Ingested_At, then end time so that ties resolve the same way
    on every run) and the idle seconds between them."""
    rows = trips.where(F.col("User_Id").isNotNull() & F.col("Trip_starttime").isNotNull())
    rows = with_time_buckets(rows, "User_Id", "Trip_starttime", hot_rows)
    with_prev = previous_row(rows, "User_Id", ["Trip_starttime", "Trip_Id", "Ingested_At", "Trip_endtime"],
                             ["Trip_Id", "Trip_endtime"], F.col("_time_bucket"))
    return with_prev.select(
        "Trip_Id", "User_Id", "Trip_starttime",
        F.col("prev_Trip_Id").alias("prev_trip_id"),
        F.col("prev_Trip_endtime").alias("prev_end"),
        floor_seconds_between(F.col("prev_Trip_endtime"), F.col("Trip_starttime")).alias("gap_seconds"))


def user_sessions(fact: DataFrame, idle_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Sessions of each rider's rides separated by more than ``idle_minutes``.

    Rides are ordered within a rider's ``bucket``, so that a heavy rider is split over many tasks.
    """
    rows = fact.where(F.col("User_Id").isNotNull()).select(
        "User_Id", "Trip_Id", "Trip_starttime", "Trip_endtime", "Origin_Id", "Destination_Id")
    tagged = gap_sessions(rows, "User_Id", "Trip_starttime", "Trip_endtime", idle_minutes * 60,
                          F.date_trunc(bucket, F.col("Trip_starttime")), tiebreak=["Trip_Id", "Trip_endtime"])
    # Each ride contributes its two stations; distinct stations are counted by
    # Spark's two-level distinct aggregation, so one long session never
    # gathers its stations in a single list.
    ends = tagged.select("User_Id", "session_start", "Trip_starttime", "Trip_endtime",
                         F.explode(F.array(
                             F.struct(F.lit(True).alias("first"), F.col("Origin_Id").alias("station")),
                             F.struct(F.lit(False).alias("first"), F.col("Destination_Id").alias("station")),
                         )).alias("_e"))
    return ends.groupBy("User_Id", "session_start").agg(
        F.max("Trip_endtime").alias("session_end"),
        F.count_if(F.col("_e.first")).alias("rides"),
        F.count_distinct(F.col("_e.station")).alias("stations"))


def chained_trips(fact: DataFrame, max_wait_minutes: int = 60, hot_rows: int = 1_000_000) -> DataFrame:
    """Rides starting where the rider's previous ride ended, within the wait limit."""
    rows = with_time_buckets(fact.where(F.col("User_Id").isNotNull()), "User_Id", "Trip_starttime", hot_rows)
    with_prev = previous_row(rows, "User_Id", ["Trip_starttime", "Trip_Id", "Trip_endtime", "Destination_Id"],
                             ["Trip_Id", "Trip_endtime", "Destination_Id"], F.col("_time_bucket"))
    prev_end = F.col("prev_Trip_endtime")
    chained = ((F.col("prev_Destination_Id") == F.col("Origin_Id"))
               & (F.col("Trip_starttime") >= prev_end)
               & (F.col("Trip_starttime") <= prev_end + F.expr(f"INTERVAL {max_wait_minutes} MINUTES")))
    return with_prev.where(chained).select(
        "Trip_Id", "User_Id", F.col("prev_Trip_Id").alias("prev_trip_id"), "Origin_Id",
        floor_seconds_between(prev_end, F.col("Trip_starttime")).alias("wait_seconds"))


def rider_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Riders first seen in a month and how many ride again k months later.

    Rides are reduced to distinct (rider, month) pairs first -- at most one row
    per rider and month -- so heavy riders carry no weight into the join."""
    active = (fact.where(F.col("User_Id").isNotNull())
                  .select("User_Id", F.date_trunc("month", F.col("Trip_starttime")).alias("m")).distinct())
    first = active.groupBy("User_Id").agg(F.min("m").alias("c"))
    pairs = active.join(first, "User_Id")
    counts = (pairs.groupBy(F.col("c"), months_between_labels(F.col("m"), F.col("c")).alias("months_after"))
                   .agg(F.count("*").alias("active")))
    sizes = counts.where(F.col("months_after") == 0).select("c", F.col("active").alias("size"))
    return counts.join(sizes, "c").select(
        month_label(F.col("c")).alias("cohort"), F.col("months_after").cast("int"), "size", "active",
        (F.col("active") / F.col("size")).alias("retention"))


def rider_profile(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("User_Id").isNotNull())
    stats = rows.groupBy("User_Id").agg(
        F.min(F.col("Trip_starttime")).alias("first_start"), F.max(F.col("Trip_starttime")).alias("last_start"),
        F.count("*").alias("rides"),
        (F.sum(hundredths(F.col("Duration_Mins"))) / F.lit(100.0)).alias("total_mins"))
    per_origin = (rows.where(F.col("Origin_Id").isNotNull())
                      .groupBy("User_Id", "Origin_Id").agg(F.count("*").alias("n")))
    favourite = (per_origin.groupBy("User_Id")
                           .agg(F.max(F.struct(F.col("n"), (-F.col("Origin_Id")).alias("neg"))).alias("_b"))
                           .select("User_Id", (-F.col("_b.neg")).alias("favourite_origin")))
    return stats.join(favourite, "User_Id", "left").select(
        "User_Id", "first_start", "last_start", "rides", "total_mins", "favourite_origin")


def trips_per_user_histogram(fact: DataFrame) -> DataFrame:
    per_user = fact.where(F.col("User_Id").isNotNull()).groupBy("User_Id").agg(F.count("*").alias("n"))
    return per_user.groupBy("n").agg(F.count("*").alias("riders"))


def commute_pairs(fact: DataFrame, min_rides: int = 5) -> DataFrame:
    """Rider and station pair (a, b) with at least ``min_rides`` morning rides
    a->b (06-09 h) and as many evening rides b->a (16-19 h)."""
    rows = fact.where(F.col("User_Id").isNotNull() & F.col("Origin_Id").isNotNull()
                      & F.col("Destination_Id").isNotNull() & (F.col("Origin_Id") != F.col("Destination_Id")))
    hour = F.hour(F.col("Trip_starttime"))
    morning = (rows.where(hour.between(6, 9))
                   .groupBy("User_Id", F.col("Origin_Id").alias("station_a"), F.col("Destination_Id").alias("station_b"))
                   .agg(F.count("*").alias("morning_rides")))
    evening = (rows.where(hour.between(16, 19))
                   .groupBy("User_Id", F.col("Destination_Id").alias("station_a"), F.col("Origin_Id").alias("station_b"))
                   .agg(F.count("*").alias("evening_rides")))
    return (morning.where(F.col("morning_rides") >= min_rides)
                   .join(evening.where(F.col("evening_rides") >= min_rides), ["User_Id", "station_a", "station_b"])
                   .select("User_Id", "station_a", "station_b", "morning_rides", "evening_rides"))


# --------------------------------------------------------------------------- entry points

def _fact(spark, data_dir):
    return build_rides_fact(Tables(spark, data_dir).trips)


def run_monthly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_ridership(_fact(spark, data_dir))


def run_rider_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_age_bands(_fact(spark, data_dir))


def run_gender_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_mix_by_month(_fact(spark, data_dir))


def run_user_trip_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_trip_gaps(Tables(spark, data_dir).trips)


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(_fact(spark, data_dir))


def run_chained_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_trips(_fact(spark, data_dir))


def run_rider_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_retention_cohorts(_fact(spark, data_dir))


def run_rider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_profile(_fact(spark, data_dir))


def run_trips_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_per_user_histogram(_fact(spark, data_dir))


def run_commute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return commute_pairs(_fact(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_RIDERSHIP_SQL = FACT_PREFIX + f"""
SELECT strftime(Trip_starttime, '%Y-%m') AS month, count(*) AS rides, count(DISTINCT User_Id) AS riders,
       {exact_mean_sql('Duration_Mins')} AS avg_mins,
       count(*) FILTER (WHERE Origin_Id = Destination_Id) AS round_trips
FROM fact GROUP BY 1"""

RIDER_AGE_BANDS_SQL = FACT_PREFIX + f"""
SELECT band, count(*) AS rides, {exact_mean_sql('Duration_Mins')} AS avg_mins
FROM (SELECT *, CASE WHEN Year_of_Birth IS NULL THEN 'unknown'
                     WHEN age < 10 OR age > 100 THEN 'invalid'
                     WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
                     WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
                     ELSE '65+' END AS band
      FROM (SELECT *, year(Trip_starttime) - Year_of_Birth AS age FROM fact))
GROUP BY band"""

GENDER_MIX_BY_MONTH_SQL = FACT_PREFIX + """
SELECT month, Gender, rides, rides / sum(rides) OVER (PARTITION BY month) AS share
FROM (SELECT strftime(Trip_starttime, '%Y-%m') AS month, Gender, count(*) AS rides FROM fact GROUP BY 1, 2)"""

USER_TRIP_GAPS_SQL = "WITH" + UTC_TRIPS_CTE + """
SELECT Trip_Id, User_Id, Trip_starttime, prev_trip_id, prev_end,
       CAST(floor((epoch_us(Trip_starttime) - epoch_us(prev_end)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM (SELECT *, lag(Trip_Id) OVER w AS prev_trip_id, lag(Trip_endtime) OVER w AS prev_end
      FROM utc_trips WHERE User_Id IS NOT NULL AND Trip_starttime IS NOT NULL
      WINDOW w AS (PARTITION BY User_Id ORDER BY Trip_starttime, Trip_Id NULLS FIRST, Ingested_At NULLS FIRST,
                                          Trip_endtime NULLS FIRST))"""

USER_SESSIONS_SQL = FACT_PREFIX + """,
ordered AS (
  SELECT *, max(Trip_endtime) OVER (PARTITION BY User_Id ORDER BY Trip_starttime, Trip_Id NULLS FIRST, Trip_endtime
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM fact WHERE User_Id IS NOT NULL),
flagged AS (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR Trip_starttime > prior_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY User_Id ORDER BY Trip_starttime, Trip_Id NULLS FIRST, Trip_endtime
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ordered),
sessions AS (
  SELECT User_Id, sid, min(Trip_starttime) AS session_start, max(Trip_endtime) AS session_end, count(*) AS rides
  FROM flagged GROUP BY User_Id, sid),
st AS (
  SELECT User_Id, sid, count(DISTINCT s) AS stations
  FROM (SELECT User_Id, sid, Origin_Id AS s FROM flagged UNION ALL SELECT User_Id, sid, Destination_Id FROM flagged)
  GROUP BY User_Id, sid)
SELECT s.User_Id, session_start, session_end, rides, stations
FROM sessions s JOIN st USING (User_Id, sid)"""

CHAINED_TRIPS_SQL = FACT_PREFIX + """
SELECT Trip_Id, User_Id, prev_trip_id, Origin_Id,
       CAST(floor((epoch_us(Trip_starttime) - epoch_us(prev_end)) / 1000000.0) AS BIGINT) AS wait_seconds
FROM (SELECT *, lag(Trip_Id) OVER w AS prev_trip_id, lag(Trip_endtime) OVER w AS prev_end,
             lag(Destination_Id) OVER w AS prev_dest
      FROM fact WHERE User_Id IS NOT NULL
      WINDOW w AS (PARTITION BY User_Id ORDER BY Trip_starttime, Trip_Id NULLS FIRST, Trip_endtime NULLS FIRST,
                                               Destination_Id NULLS FIRST))
WHERE prev_dest = Origin_Id AND Trip_starttime >= prev_end AND Trip_starttime <= prev_end + INTERVAL 60 MINUTE"""

RIDER_RETENTION_COHORTS_SQL = FACT_PREFIX + """,
active AS (SELECT DISTINCT User_Id, date_trunc('month', Trip_starttime) AS m FROM fact WHERE User_Id IS NOT NULL),
firsts AS (SELECT User_Id, min(m) AS c FROM active GROUP BY User_Id),
counts AS (SELECT c, CAST((year(m) - year(c)) * 12 + month(m) - month(c) AS INTEGER) AS months_after,
                  count(*) AS active
           FROM active JOIN firsts USING (User_Id) GROUP BY 1, 2)
SELECT strftime(c, '%Y-%m') AS cohort, months_after, size, active, active / size AS retention
FROM counts JOIN (SELECT c, active AS size FROM counts WHERE months_after = 0) USING (c)"""

RIDER_PROFILE_SQL = FACT_PREFIX + """,
fav AS (SELECT User_Id, arg_max(Origin_Id, n * 100000000000 - Origin_Id) AS favourite_origin
        FROM (SELECT User_Id, Origin_Id, count(*) AS n FROM fact
              WHERE User_Id IS NOT NULL AND Origin_Id IS NOT NULL GROUP BY 1, 2)
        GROUP BY User_Id)
SELECT User_Id, min(Trip_starttime) AS first_start, max(Trip_starttime) AS last_start, count(*) AS rides,
       sum(CAST(round(Duration_Mins * 100) AS BIGINT)) / CAST(100 AS DOUBLE) AS total_mins,
       any_value(favourite_origin) AS favourite_origin
FROM fact LEFT JOIN fav USING (User_Id) WHERE User_Id IS NOT NULL GROUP BY User_Id"""

TRIPS_PER_USER_HISTOGRAM_SQL = FACT_PREFIX + """
SELECT n, count(*) AS riders
FROM (SELECT User_Id, count(*) AS n FROM fact WHERE User_Id IS NOT NULL GROUP BY 1) GROUP BY n"""

COMMUTE_PAIRS_SQL = FACT_PREFIX + """,
r AS (SELECT * FROM fact WHERE User_Id IS NOT NULL AND Origin_Id IS NOT NULL AND Destination_Id IS NOT NULL
        AND Origin_Id <> Destination_Id),
m AS (SELECT User_Id, Origin_Id AS station_a, Destination_Id AS station_b, count(*) AS morning_rides
      FROM r WHERE hour(Trip_starttime) BETWEEN 6 AND 9 GROUP BY 1, 2, 3),
e AS (SELECT User_Id, Destination_Id AS station_a, Origin_Id AS station_b, count(*) AS evening_rides
      FROM r WHERE hour(Trip_starttime) BETWEEN 16 AND 19 GROUP BY 1, 2, 3)
SELECT User_Id, station_a, station_b, morning_rides, evening_rides
FROM m JOIN e USING (User_Id, station_a, station_b)
WHERE morning_rides >= 5 AND evening_rides >= 5"""
