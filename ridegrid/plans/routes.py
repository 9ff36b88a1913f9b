"""Route reports over the published rides (fact rides with both stations known)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.rounding import exact_mean_2dp, hundredths
from ridegrid.functions.text import zone
from ridegrid.functions.timefns import month_label
from ridegrid.operators.joins import broadcast_within
from ridegrid.operators.sketches import heavy_hitters
from ridegrid.plans.warehouse import (
    ANALYTICS_PREFIX, FACT_PREFIX, build_dim_stations, build_rides_fact, exact_mean_sql, routed_rides,
)
from ridegrid.sources.tables import Tables

ZONES = ["CENTRO", "NORTE", "SUR", "PONIENTE", "ORIENTE"]


def route_summary(routed: DataFrame) -> DataFrame:
    return routed.groupBy("Route").agg(
        F.count("*").alias("rides"), exact_mean_2dp(F.col("Duration_Mins")).alias("avg_mins"),
        F.min(F.col("Duration_Mins")).alias("min_mins"), F.max(F.col("Duration_Mins")).alias("max_mins"))


def route_mean_by_month(routed: DataFrame) -> DataFrame:
    return routed.groupBy(month_label(F.col("Trip_starttime")).alias("month"), "Route").agg(
        F.count("*").alias("rides"), exact_mean_2dp(F.col("Duration_Mins")).alias("avg_mins"))


def top_routes_per_month(routed: DataFrame, top: int = 10) -> DataFrame:
    """Busiest routes of each month; ties share a rank, so a month can list
    more than ``top`` routes.  Ranking runs on the (month, route) aggregate."""
    per = (routed.where(F.col("Route").isNotNull())
                 .groupBy(month_label(F.col("Trip_starttime")).alias("month"), "Route")
                 .agg(F.count("*").alias("rides"), exact_mean_2dp(F.col("Duration_Mins")).alias("avg_mins")))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("rides")))
    return (per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
               .select("month", "Route", "rides", "rank", "avg_mins"))


def route_duration_median(routed: DataFrame) -> DataFrame:
    """Exact median per route.  The percentile aggregate keeps a map of
    distinct durations per group, which stays small however many rides a
    route has, and merges partial maps across tasks."""
    return routed.groupBy("Route").agg(F.count("*").alias("rides"),
                                       F.median(F.col("Duration_Mins")).alias("median_mins"))


def route_duration_outliers(routed: DataFrame, max_routes: int, min_rides: int = 30,
                            sigmas: int = 3) -> DataFrame:
    """Rides more than ``sigmas`` population standard deviations from their
    route mean, for routes with at least ``min_rides`` rides.

    Moments are exact sums of hundredths (decimal), so the test
    ``(n x - S1)^2 > sigmas^2 (n S2 - S1^2)`` is decided exactly and does not
    depend on summation order."""
    h = hundredths(F.col("Duration_Mins")).cast("decimal(38,0)")
    stats = (routed.where(F.col("Route").isNotNull())
                   .groupBy(F.col("Route").alias("_r"))
                   .agg(F.count("*").alias("_n"), F.sum(h).alias("_s1"), F.sum(h * h).alias("_s2"))
                   .where(F.col("_n") >= min_rides))
    stats = broadcast_within(stats, max_routes)
    rows = routed.join(stats, F.col("Route") == F.col("_r"))
    n = F.col("_n").cast("decimal(38,0)")
    dev = n * h - F.col("_s1")
    spread = n * F.col("_s2") - F.col("_s1") * F.col("_s1")
    mean = F.col("_s1").cast("double") / F.col("_n") / 100.0
    std = F.sqrt(spread.cast("double")) / F.col("_n") / 100.0
    return (rows.where((spread > 0) & (dev * dev > sigmas * sigmas * spread))
                .select("Trip_Id", "Route", "Trip_starttime", "Duration_Mins",
                        mean.alias("route_mean"), ((F.col("Duration_Mins") - mean) / std).alias("z")))


def route_duration_percentiles_approx(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 per route from Spark's mergeable quantile sketch; the
    rank error is at most rides/accuracy, and reported values are durations
    that occur on the route."""
    q = F.percentile_approx(F.col("Duration_Mins"), [0.5, 0.9, 0.99], accuracy)
    return (routed.groupBy("Route").agg(F.count("*").alias("rides"), q.alias("_q"))
                  .select("Route", "rides", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99")))


def heavy_hitter_routes_approx(routed: DataFrame, min_share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Routes above ``min_share`` of all routed rides, from mergeable sketches
    of at most ``counters`` counters per task."""
    hh = heavy_hitters(routed, "Route", min_share, counters)
    return hh.select("Route", F.col("est_rows").alias("est_rides"), "share")


def location_flow_matrix(routed: DataFrame) -> DataFrame:
    """Rides from each origin zone to each destination zone, as one column per
    known zone plus ``other``.  Pivot values are fixed, so no extra pass is
    needed to discover them."""
    dest = zone(F.col("destination_location"))
    bucket = F.when(dest.isin(*ZONES), dest).otherwise(F.lit("other"))
    pivoted = (routed.withColumn("_dest", bucket)
                     .groupBy(zone(F.col("origin_location")).alias("origin_zone"))
                     .pivot("_dest", ZONES + ["other"]).count())
    zero = F.lit(0).cast("long")
    return pivoted.select("origin_zone", *[F.coalesce(F.col(z), zero).alias(z) for z in ZONES + ["other"]])


def trips_rollup(routed: DataFrame) -> DataFrame:
    """Rides and mean duration over (origin zone, start year, gender) with
    subtotals and a grand total; ``level`` counts the grouping columns used."""
    keyed = routed.select(zone(F.col("origin_location")).alias("zone"), F.year(F.col("Trip_starttime")).alias("year"),
                          "Gender", "Duration_Mins")
    rolled = keyed.rollup("zone", "year", "Gender").agg(
        F.count("*").alias("rides"), exact_mean_2dp(F.col("Duration_Mins")).alias("avg_mins"),
        (3 - F.grouping("zone") - F.grouping("year") - F.grouping("Gender")).cast("int").alias("level"))
    return rolled.select("zone", "year", "Gender", "level", "rides", "avg_mins")


def route_hourly_profile(routed: DataFrame) -> DataFrame:
    """Rides and exact mean duration per route and start hour, to see how a
    route's travel time changes over the day."""
    return (routed.where(F.col("Route").isNotNull())
                  .groupBy("Route", F.hour("Trip_starttime").alias("hour"))
                  .agg(F.count("*").alias("rides"), exact_mean_2dp(F.col("Duration_Mins")).alias("avg_mins")))


# --------------------------------------------------------------------------- entry points

def _routed(spark, data_dir, columns=None):
    t = Tables(spark, data_dir)
    routed, bound = routed_rides(build_rides_fact(t.trips), build_dim_stations(t.stations), columns)
    return routed, bound


def run_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_summary(_routed(spark, data_dir)[0])


def run_route_mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_mean_by_month(_routed(spark, data_dir)[0])


def run_top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes_per_month(_routed(spark, data_dir)[0])


def run_route_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_duration_median(_routed(spark, data_dir)[0])


def run_route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    routed, bound = _routed(spark, data_dir)
    return route_duration_outliers(routed, bound)


def run_route_duration_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_duration_percentiles_approx(_routed(spark, data_dir)[0])


def run_heavy_hitter_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_routes_approx(_routed(spark, data_dir)[0])


def run_route_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_hourly_profile(_routed(spark, data_dir)[0])


def run_location_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_flow_matrix(_routed(spark, data_dir, ["location"])[0])


def run_trips_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_rollup(_routed(spark, data_dir, ["location"])[0])


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ROUTE_SUMMARY_SQL = ANALYTICS_PREFIX + f"""
SELECT Route, count(*) AS rides, {exact_mean_sql('Duration_Mins')} AS avg_mins,
       min(Duration_Mins) AS min_mins, max(Duration_Mins) AS max_mins
FROM analytics GROUP BY Route"""

ROUTE_MEAN_BY_MONTH_SQL = ANALYTICS_PREFIX + f"""
SELECT strftime(Trip_starttime, '%Y-%m') AS month, Route, count(*) AS rides,
       {exact_mean_sql('Duration_Mins')} AS avg_mins
FROM analytics GROUP BY 1, 2"""

TOP_ROUTES_PER_MONTH_SQL = ANALYTICS_PREFIX + f"""
SELECT month, Route, rides, rank, avg_mins FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY rides DESC) AS INTEGER) AS rank FROM (
    SELECT strftime(Trip_starttime, '%Y-%m') AS month, Route, count(*) AS rides,
           {exact_mean_sql('Duration_Mins')} AS avg_mins
    FROM analytics WHERE Route IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

ROUTE_DURATION_MEDIAN_SQL = ANALYTICS_PREFIX + """
SELECT Route, count(*) AS rides, median(Duration_Mins) AS median_mins FROM analytics GROUP BY Route"""

ROUTE_DURATION_OUTLIERS_SQL = ANALYTICS_PREFIX + """,
h AS (SELECT *, CAST(round(Duration_Mins * 100) AS HUGEINT) AS hd FROM analytics WHERE Route IS NOT NULL),
s AS (SELECT Route, CAST(count(*) AS HUGEINT) AS n, sum(hd) AS s1, sum(hd * hd) AS s2
      FROM h GROUP BY Route HAVING count(*) >= 30)
SELECT Trip_Id, Route, Trip_starttime, Duration_Mins, CAST(s1 AS DOUBLE) / n / 100 AS route_mean,
       (Duration_Mins - CAST(s1 AS DOUBLE) / n / 100) / (sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) / n / 100) AS z
FROM h JOIN s USING (Route)
WHERE n * s2 - s1 * s1 > 0 AND (n * hd - s1) * (n * hd - s1) > 9 * (n * s2 - s1 * s1)"""

ROUTE_HOURLY_PROFILE_SQL = ANALYTICS_PREFIX + f"""
SELECT Route, CAST(hour(Trip_starttime) AS INTEGER) AS hour, count(*) AS rides,
       {exact_mean_sql('Duration_Mins')} AS avg_mins
FROM analytics WHERE Route IS NOT NULL GROUP BY 1, 2"""

_ZONED_PREFIX = FACT_PREFIX + r""",
zd AS (SELECT id, obcn, upper(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS z FROM stations),
zoned AS (SELECT f.*, o.z AS oz, d.z AS dz, o.obcn || ' to ' || d.obcn AS Route
          FROM fact f JOIN zd o ON f.Origin_Id = o.id JOIN zd d ON f.Destination_Id = d.id)"""

LOCATION_FLOW_MATRIX_SQL = _ZONED_PREFIX + """
SELECT oz AS origin_zone,
       count(*) FILTER (WHERE dz = 'CENTRO') AS CENTRO, count(*) FILTER (WHERE dz = 'NORTE') AS NORTE,
       count(*) FILTER (WHERE dz = 'SUR') AS SUR, count(*) FILTER (WHERE dz = 'PONIENTE') AS PONIENTE,
       count(*) FILTER (WHERE dz = 'ORIENTE') AS ORIENTE,
       count(*) FILTER (WHERE dz IS NULL OR dz NOT IN ('CENTRO', 'NORTE', 'SUR', 'PONIENTE', 'ORIENTE')) AS other
FROM zoned GROUP BY oz"""

TRIPS_ROLLUP_SQL = _ZONED_PREFIX + f"""
SELECT oz AS zone, y AS year, Gender, CAST(3 - grouping(oz) - grouping(y) - grouping(Gender) AS INTEGER) AS level,
       count(*) AS rides, {exact_mean_sql('Duration_Mins')} AS avg_mins
FROM (SELECT *, CAST(year(Trip_starttime) AS INTEGER) AS y FROM zoned)
GROUP BY ROLLUP (oz, y, Gender)"""
