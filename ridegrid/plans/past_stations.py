"""Fact rides published with their stations as listed at the time of the ride."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import route_label, station_name
from ridegrid.operators.history import validity_by_id
from ridegrid.operators.joins import size_checked_broadcast
from ridegrid.plans.ingest import ingest_station_file
from ridegrid.plans.stations import CURRENT_SNAPSHOT_DATE, OLD_SNAPSHOT_DATE
from ridegrid.plans.warehouse import build_rides_fact
from ridegrid.session import fresh_run_dir
from ridegrid.sources.sinks import read_monthly_table, write_monthly_table
from ridegrid.sources.tables import Tables


def rides_with_station_history(fact: DataFrame, snapshots: list[tuple[DataFrame, dt.date]]) -> DataFrame:
    """Join each ride to the station rows that held on its start date, from dated snapshots.

    A station closed, renamed or moved since keeps what it was for the rides before.  A
    ride with an unknown or null station drops; an id listed with several different rows
    multiplies its rides.  The versions are broadcast after a size check.
    """
    versions, _ = size_checked_broadcast(validity_by_id(snapshots).select(
        "id", station_name(F.col("name")).alias("name"), "obcn", "status", "first_day", "end_day"))
    day = F.unix_date(F.to_date("Trip_starttime"))
    for role, station in ("origin", F.col("Origin_Id")), ("destination", F.col("Destination_Id")):
        side = versions.select(F.col("id").alias("key"), F.col("first_day"), F.col("end_day"),
                               *[F.col(c).alias(f"{role}_{c}") for c in ("name", "obcn", "status")])
        held = (station == F.col("key")) & (day >= F.col("first_day")) & (day < F.col("end_day"))
        fact = fact.join(side, held).drop("key", "first_day", "end_day")
    return fact.select(
        "Trip_Id", "User_Id", "Trip_starttime", "Trip_endtime", "Origin_Id", "Destination_Id", "Duration_Mins",
        route_label(F.col("origin_obcn"), F.col("destination_obcn")).alias("Route"),
        "origin_name", "origin_status", "destination_name", "destination_status")


def run_rides_with_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rides with their stations of the time under a fresh run folder and read them back."""
    t = Tables(spark, data_dir)
    root = f"{fresh_run_dir(spark, 'station-versions')}/rides"
    old, _ = ingest_station_file(t.station_lines)
    rides = rides_with_station_history(build_rides_fact(t.trips), [(old, OLD_SNAPSHOT_DATE), (t.stations, CURRENT_SNAPSHOT_DATE)])
    write_monthly_table(rides, root)
    return read_monthly_table(spark, root).select(*rides.columns)
