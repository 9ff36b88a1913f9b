"""The station network formed by fact rides: PageRank, well-used links and fastest journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.rounding import hundredths
from ridegrid.operators.graph import connected_components, pagerank, shortest_paths
from ridegrid.plans.warehouse import build_rides_fact
from ridegrid.session import shared_dir
from ridegrid.sources.tables import Tables


def ride_edges(fact: DataFrame) -> DataFrame:
    """Directed edge weights: rides per (origin, destination), self-loops included."""
    return (fact.where(F.col("Origin_Id").isNotNull() & F.col("Destination_Id").isNotNull())
                .groupBy(F.col("Origin_Id").alias("src"), F.col("Destination_Id").alias("dst"))
                .agg(F.count("*").cast("double").alias("weight")))


def station_pagerank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    ranks = pagerank(ride_edges(fact), damping)
    return ranks.select(F.col("node").alias("station_id"), F.col("rank").alias("pagerank"))


def station_components(fact: DataFrame, min_rides: int = 10) -> DataFrame:
    """Components of the undirected graph linking two different stations with
    at least ``min_rides`` rides between them (both directions summed)."""
    pairs = (fact.where(F.col("Origin_Id").isNotNull() & F.col("Destination_Id").isNotNull()
                        & (F.col("Origin_Id") != F.col("Destination_Id")))
                 .groupBy(F.least("Origin_Id", "Destination_Id").alias("a"),
                          F.greatest("Origin_Id", "Destination_Id").alias("b"))
                 .agg(F.count("*").alias("rides"))
                 .where(F.col("rides") >= min_rides))
    labels = connected_components(pairs.select("a", "b"))
    size = F.count("*").over(Window.partitionBy("component"))
    return labels.select(F.col("node").alias("station_id"), "component", size.alias("size"))


def fastest_journeys(fact: DataFrame, min_rides: int = 10) -> DataFrame:
    """Fastest way between any two stations by one ride or a chain of rides, changes taking no time.

    A link is a direction that at least ``min_rides`` rides of positive duration
    took; its time is their median.  Times are summed as whole two-hundredths of a
    minute, as the median of an even number of rides may end in half a hundredth.
    """
    origin, destination = F.col("Origin_Id"), F.col("Destination_Id")
    links = (fact.where((origin != destination) & (F.col("Duration_Mins") > 0))
                 .groupBy(origin.alias("src"), destination.alias("dst"))
                 .agg(F.count("*").alias("n"), F.percentile(hundredths(F.col("Duration_Mins")), F.lit(0.5)).alias("median"))
                 .where(F.col("n") >= min_rides)
                 .select("src", "dst", F.round(F.col("median") * 2).cast("long").alias("cost")).checkpoint())
    direct = links.withColumnRenamed("cost", "direct")
    return shortest_paths(links).join(direct, ["src", "dst"], "left").select(
        F.col("src").alias("from_station"), F.col("dst").alias("to_station"), (F.col("cost") / 200).alias("minutes"),
        F.col("steps").alias("rides"), (F.col("direct") / 200).alias("direct_mins"))


def run_fastest_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest journey between any two stations that rides connect."""
    shared_dir(spark)
    return fastest_journeys(build_rides_fact(Tables(spark, data_dir).trips))


def run_station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_pagerank(build_rides_fact(Tables(spark, data_dir).trips))


def run_station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_components(build_rides_fact(Tables(spark, data_dir).trips))
