"""Ride volumes over calendar time: growth, moving averages, weekly profile,
duration distribution and rides in progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.timefns import month_label
from ridegrid.operators.concurrency import daily_peaks, open_at_hours
from ridegrid.plans.warehouse import FACT_PREFIX, build_rides_fact
from ridegrid.sources.tables import Tables


# Period covered by the monthly ride files.
PERIOD_FIRST_DAY = dt.date(2020, 1, 1)
PERIOD_LAST_DAY = dt.date(2024, 3, 31)


def monthly_growth_yoy(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(F.date_trunc("month", F.col("Trip_starttime")).alias("m")).agg(F.count("*").alias("rides"))
    prior = per.select((F.col("m") + F.expr("INTERVAL 12 MONTHS")).alias("m"), F.col("rides").alias("prior_rides"))
    return (per.join(prior, "m", "left")
               .select(month_label(F.col("m")).alias("month"), "rides", "prior_rides",
                       (F.col("rides") / F.col("prior_rides") - 1).alias("growth")))


def daily_trips_moving_avg(fact: DataFrame, days: int = 7) -> DataFrame:
    """Rides per start date, every date from the first to the last included,
    with a trailing ``days``-day mean.

    Each date's count is sent to the ``days`` dates whose window holds it and
    summed there, so no window function needs the whole calendar in one
    task.  The mean divides by the number of window dates on or after the
    first date."""
    per = fact.groupBy(F.to_date("Trip_starttime").alias("day")).agg(F.count("*").alias("n"))
    span = per.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("lo", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(per, "day", "left").select(
        "day", "lo", F.coalesce("n", F.lit(0)).cast("long").alias("rides"))
    spread = filled.select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("target"),
                           "rides")
    trailing = spread.groupBy(F.col("target").alias("day")).agg(F.sum("rides").alias("window_rides"))
    window_days = F.least(F.lit(days), F.datediff("day", "lo") + 1)
    return (filled.join(trailing, "day")
                  .select("day", "rides", (F.col("window_rides") / window_days).alias("avg_7d")))


def weekday_hour_profile(fact: DataFrame, first_day: dt.date = PERIOD_FIRST_DAY,
                         last_day: dt.date = PERIOD_LAST_DAY) -> DataFrame:
    """Mean rides per (weekday, hour) cell: rides / number of such weekdays in
    the period.  All 168 cells appear."""
    weekday = (F.weekday(F.col("Trip_starttime")) + 1).alias("weekday")
    counts = fact.groupBy(weekday, F.hour(F.col("Trip_starttime")).alias("hour")).agg(F.count("*").alias("rides"))
    spark = fact.sparkSession
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("d"))
    days = dates.groupBy((F.weekday("d") + 1).alias("weekday")).agg(F.count("*").cast("int").alias("days"))
    cells = days.select("weekday", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (cells.join(counts, ["weekday", "hour"], "left")
                 .select(F.col("weekday").cast("int"), F.col("hour").cast("int"),
                         F.coalesce("rides", F.lit(0)).cast("long").alias("rides"), "days",
                         (F.coalesce("rides", F.lit(0)) / F.col("days")).alias("avg_rides")))


def duration_histogram(fact: DataFrame, width: int = 5, cap: int = 120) -> DataFrame:
    d = F.col("Duration_Mins")
    bucket = (F.when(d < 0, -width).when(d >= cap, cap)
               .otherwise((F.floor(d / width) * width).cast("int")))
    return fact.groupBy(bucket.cast("int").alias("bucket_min")).agg(F.count("*").alias("rides"))


def concurrent_rides_hourly(fact: DataFrame) -> DataFrame:
    return open_at_hours(fact.where(F.col("Trip_endtime") > F.col("Trip_starttime")), "Trip_starttime", "Trip_endtime")


def peak_concurrency_daily(fact: DataFrame) -> DataFrame:
    return daily_peaks(fact.where(F.col("Trip_endtime") > F.col("Trip_starttime")), "Trip_starttime", "Trip_endtime")


# --------------------------------------------------------------------------- entry points

def _fact(spark, data_dir):
    return build_rides_fact(Tables(spark, data_dir).trips)


def run_monthly_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_growth_yoy(_fact(spark, data_dir))


def run_daily_trips_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trips_moving_avg(_fact(spark, data_dir))


def run_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile(_fact(spark, data_dir))


def run_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_histogram(_fact(spark, data_dir))


def run_concurrent_rides_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_rides_hourly(_fact(spark, data_dir))


def run_peak_concurrency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrency_daily(_fact(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_GROWTH_YOY_SQL = FACT_PREFIX + """,
per AS (SELECT date_trunc('month', Trip_starttime) AS m, count(*) AS rides FROM fact GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS month, a.rides, b.rides AS prior_rides, a.rides / b.rides - 1 AS growth
FROM per a LEFT JOIN per b ON b.m = a.m - INTERVAL 12 MONTH"""

DAILY_TRIPS_MOVING_AVG_SQL = FACT_PREFIX + """,
per AS (SELECT CAST(Trip_starttime AS DATE) AS day, count(*) AS n FROM fact GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per)
SELECT day, coalesce(n, 0) AS rides,
       avg(coalesce(n, 0)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM cal LEFT JOIN per USING (day)"""

WEEKDAY_HOUR_PROFILE_SQL = FACT_PREFIX + """,
counts AS (SELECT CAST(isodow(Trip_starttime) AS INTEGER) AS weekday, CAST(hour(Trip_starttime) AS INTEGER) AS hour,
                  count(*) AS rides FROM fact GROUP BY 1, 2),
days AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(count(*) AS INTEGER) AS days
         FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS d)
         GROUP BY 1),
cells AS (SELECT weekday, days, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM days)
SELECT weekday, hour, coalesce(rides, 0) AS rides, days, coalesce(rides, 0) / days AS avg_rides
FROM cells LEFT JOIN counts USING (weekday, hour)"""

DURATION_HISTOGRAM_SQL = FACT_PREFIX + """
SELECT CAST(CASE WHEN Duration_Mins < 0 THEN -5 WHEN Duration_Mins >= 120 THEN 120
                 ELSE floor(Duration_Mins / 5) * 5 END AS INTEGER) AS bucket_min, count(*) AS rides
FROM fact GROUP BY 1"""

CONCURRENT_RIDES_HOURLY_SQL = FACT_PREFIX + """,
r AS (SELECT * FROM fact WHERE Trip_endtime > Trip_starttime),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(Trip_starttime)), date_trunc('hour', max(Trip_endtime)),
                                        INTERVAL 1 HOUR)) AS hour_start FROM r)
SELECT hour_start, count(r.Trip_starttime) AS in_progress
FROM hours LEFT JOIN r ON r.Trip_starttime <= hours.hour_start AND hours.hour_start < r.Trip_endtime
GROUP BY hour_start"""

PEAK_CONCURRENCY_DAILY_SQL = FACT_PREFIX + """,
r AS (SELECT * FROM fact WHERE Trip_endtime > Trip_starttime),
ev AS (SELECT t, sum(d) AS d FROM (SELECT Trip_starttime AS t, 1 AS d FROM r
                                   UNION ALL SELECT Trip_endtime, -1 FROM r) GROUP BY t),
lv AS (SELECT t, sum(d) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM ev)
SELECT day, peak, peak_at FROM (
  SELECT CAST(t AS DATE) AS day, max(level) AS peak, arg_min(t, -level * 1e13 + epoch_us(t)) AS peak_at
  FROM lv GROUP BY 1)
WHERE peak > 0"""
