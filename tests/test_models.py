"""Models: each must beat its simple baseline on held-out dates or rides."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridegrid.plans import models, warehouse
from ridegrid.schemas import RAW_RIDES, RAW_STATIONS


@pytest.fixture(scope="module")
def fact(spark, sf_mid):
    return warehouse.run_build_rides_fact(spark, sf_mid).cache()


def test_demand_forecast_beats_seasonal_naive(fact):
    out = models.station_demand_forecast(fact).collect()
    daily = defaultdict(int)
    for r in fact.where("Origin_Id is not null").select("Origin_Id", F.to_date("Trip_starttime").alias("d")).collect():
        daily[(r.Origin_Id, r.d)] += 1
    assert all(r.predicted >= 0 for r in out)
    assert all(r.actual == daily.get((r.Origin_Id, r.day), 0) for r in out)
    assert len({r.day for r in out}) == 28
    mae = sum(abs(r.actual - r.predicted) for r in out) / len(out)
    naive = sum(abs(r.actual - daily.get((r.Origin_Id, r.day - dt.timedelta(days=7)), 0)) for r in out) / len(out)
    assert mae < naive


def test_duration_model_beats_route_median(fact):
    rows = fact.where("Origin_Id is not null and Destination_Id is not null and Duration_Mins between 0 and 240")
    last = rows.select(F.max(F.date_trunc("month", "Trip_starttime"))).first()[0]
    train = rows.where(F.date_trunc("month", "Trip_starttime") < last)
    test = rows.where(F.date_trunc("month", "Trip_starttime") >= last)
    overall = train.select(F.median("Duration_Mins")).first()[0]
    route = {(r.Origin_Id, r.Destination_Id): r.m for r in
             train.groupBy("Origin_Id", "Destination_Id").agg(F.median("Duration_Mins").alias("m")).collect()}
    base = [abs(r.Duration_Mins - route.get((r.Origin_Id, r.Destination_Id), overall)) for r in test.collect()]
    out = models.trip_duration_model(fact).collect()
    assert len(out) == len(base)
    mae = sum(abs(r.actual_mins - r.predicted_mins) for r in out) / len(out)
    assert mae < sum(base) / len(base)


def test_gender_imputation_fills_every_missing_rider(fact):
    out = models.gender_imputation_model(fact).collect()
    missing = {r.User_Id for r in fact.where("User_Id is not null and not Gender in ('M', 'F')").collect()}
    assert {r.User_Id for r in out} == missing
    useful = out[0].holdout_accuracy > out[0].baseline_accuracy
    assert all(r.gender in (("M", "F") if useful or r.source == "declared" else ("NOT_SPECIFIED",)) for r in out)
    assert 0.5 <= out[0].holdout_accuracy <= 1.0


def test_gender_is_predicted_where_rides_tell_it(spark):
    """Made-up riders: women ride in the morning, men in the evening, and every tenth rider declares nothing."""
    t = dt.datetime(2024, 1, 2)
    rides = [(1, u, None if u % 10 == 0 else "FM"[u % 3 == 0], 1990, t.replace(hour=18 if u % 3 == 0 else 7), t.replace(hour=19), 1, 2)
             for u in range(300) for _ in range(3)]
    out = models.gender_imputation_model(warehouse.build_rides_fact(spark.createDataFrame(rides, RAW_RIDES))).collect()
    assert {r.User_Id: r.gender for r in out} == {u: "FM"[u % 3 == 0] for u in range(0, 300, 10)}
    assert out[0].holdout_accuracy == 1 > out[0].baseline_accuracy


def test_zones_cover_located_stations(spark, sf_mid, fact):
    stations = spark.read.parquet(f"{sf_mid}/stations.parquet")
    out = models.station_zones_kmeans(fact, stations).collect()
    assert {r.zone_id for r in out} <= set(range(5))
    assert len(out) == len({r.id for r in out})


def test_rebalancing_moves_conserve_bikes(spark):
    # Made-up day: stations 1 and 2 gain bikes, 3 and 4 lose them; 5 sits in another zone.
    t = dt.datetime(2024, 1, 1, 8)
    rides = [(i, 1, "M", 1990, t, t + dt.timedelta(minutes=5), o, d) for i, (o, d) in enumerate(
        [(3, 1), (3, 1), (3, 1), (4, 2), (4, 1), (4, 2), (5, 5)])]
    fact = spark.createDataFrame(rides, "Trip_Id long, User_Id long, Gender string, Year_of_Birth long, "
                                        "Trip_starttime timestamp, Trip_endtime timestamp, Origin_Id long, "
                                        "Destination_Id long").withColumn("Duration_Mins", F.lit(5.0))
    st = spark.createDataFrame([(i, f"({i})", f"C{i}", "centro " if i < 5 else "SUR", 1.0, 1.0, "IN_SERVICE")
                                for i in range(1, 6)], RAW_STATIONS)
    moves = models.rebalancing_plan(fact, st).collect()
    sent, got = defaultdict(int), defaultdict(int)
    for m in moves:
        assert m.zone == "CENTRO"
        sent[m.from_station] += m.bikes
        got[m.to_station] += m.bikes
    assert dict(sent) == {1: 4, 2: 2} and dict(got) == {3: 3, 4: 3}
