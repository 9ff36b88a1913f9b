"""Dashboard estimates and samples for exploration at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.timefns import month_label
from ridegrid.operators.sampling import stratified_sample
from ridegrid.plans.warehouse import build_rides_fact
from ridegrid.sources.tables import Tables


def distinct_riders_approx(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct riders per origin station from HyperLogLog++ sketches.
    Sketches merge by register maximum, so the estimate does not depend on row
    order or partitioning."""
    return (trips.where(F.col("Origin_Id").isNotNull() & F.col("User_Id").isNotNull())
                 .groupBy("Origin_Id")
                 .agg(F.approx_count_distinct("User_Id", relative_sd).cast("long").alias("est_riders")))


def stratified_trip_sample(fact: DataFrame, seed: int = 42, fraction_pct: int = 1) -> DataFrame:
    """``max(1, round(n * fraction_pct / 100))`` fact rows per start month
    (half rounded up), drawn uniformly without replacement; reproducible for
    a given seed."""
    month = month_label(F.col("Trip_starttime"))
    counts = fact.groupBy(month.alias("_stratum")).agg(F.count("*").alias("n"))
    k = F.greatest(F.lit(1), F.floor((F.col("n") * fraction_pct + 50) / 100)).cast("long")
    sizes = counts.select("_stratum", k.alias("k"))
    return stratified_sample(fact, month, sizes, seed)


def run_distinct_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_riders_approx(Tables(spark, data_dir).trips)


def run_stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_trip_sample(build_rides_fact(Tables(spark, data_dir).trips))
