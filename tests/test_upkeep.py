"""Upkeep jobs and reports on small made-up rides with hand-worked results."""

import datetime as dt

import pytest

from ridegrid.plans import models, stock, upkeep, warehouse
from ridegrid.schemas import RAW_RIDES, RAW_STATIONS
from ridegrid.sources.sinks import write_ride_months

t = dt.datetime
LANDED = ("Trip_Id long, User_Id long, Gender string, Year_of_Birth long, Trip_starttime timestamp, "
          "Trip_endtime timestamp, Origin_Id long, Destination_Id long, Ingested_At timestamp")


def stations(spark, *ids):
    return spark.createDataFrame([(i, f"(A-{i}) Somewhere", f"A-{i}", "A", 1.0, 1.0, "IN_SERVICE") for i in ids], RAW_STATIONS)


def ride(trip, user, start, minutes=10, origin=1, destination=2):
    end = start and start + dt.timedelta(minutes=minutes)
    return trip, user, "M", 1990, start, end, origin, destination


def test_erasing_empties_months_and_keeps_rides_without_rider(spark, tmp_path):
    rows = [ride(1, 7, t(2024, 1, 5)), ride(2, 7, None), ride(3, None, t(2024, 2, 5)),
            ride(4, 7, t(2024, 2, 6)), ride(5, 8, t(2024, 2, 7), 20), ride(5, 8, t(2024, 2, 7), 20)]
    raw = spark.createDataFrame(rows, RAW_RIDES)
    root = str(tmp_path)
    write_ride_months(raw.selectExpr("*", "year(Trip_starttime) AS year", "month(Trip_starttime) AS month"), f"{root}/raw/rides")
    upkeep.publish_rides(spark, root, stations(spark, 1, 2))
    gone = spark.createDataFrame([(7,), (99,)], "User_Id long")
    for _ in range(2):
        left = upkeep.erase_riders(spark, root, stations(spark, 1, 2), gone)
        assert sorted((r.Trip_Id, r.Avg_Ride_Duration_By_Route) for r in left.collect()) == [(3, 16.67), (5, 16.67), (5, 16.67)]
        for table in "raw/rides", "warehouse/Rides_Fact", "warehouse/rides_analytics":
            assert spark.read.parquet(f"{root}/{table}").where("User_Id = 7").isEmpty()


def test_tables_are_published_without_shuffling_rides(spark, tmp_path, monkeypatch):
    """Raw rides lie by month already, so each table is written by the tasks that read the one before."""
    raw = spark.createDataFrame([ride(i, i, t(2024, i, 5)) for i in range(1, 4)], RAW_RIDES)
    root = str(tmp_path)
    write_ride_months(raw.selectExpr("*", "year(Trip_starttime) AS year", "month(Trip_starttime) AS month"), f"{root}/raw/rides")
    hints = []
    hint = type(raw).hint
    monkeypatch.setattr(type(raw), "hint", lambda df, name, *keys: hints.append(name) or hint(df, name, *keys))
    published = upkeep.publish_rides(spark, root, stations(spark, 1, 2))
    assert published.count() == 3
    assert "rebalance" not in hints


def test_every_ride_is_accounted_for(spark):
    raw = spark.createDataFrame([
        ride(1, 1, t(2024, 1, 5)), ride(2, 1, t(2024, 1, 5), origin=9), ride(3, 1, t(2024, 1, 5, 23, 55)),
        ride(4, 1, t(2024, 1, 6), origin=None), ride(5, 1, None)], RAW_RIDES)
    known = stations(spark, 1, 2, 2)
    fact = warehouse.build_rides_fact(raw)
    published = warehouse.build_rides_analytics(fact, warehouse.build_dim_stations(known))
    report = upkeep.reconcile_warehouse(raw, known, fact, published)
    assert sorted(map(tuple, report.collect()), key=str) == [("2024-01", 4, 0, 1, 3, 2, 1, 2), (None, 1, 1, 0, 0, 0, 0, 0)]
    with pytest.raises(Exception, match="2024-01"):
        upkeep.reconcile_warehouse(raw, known, fact, published.limit(1)).collect()


def test_restated_month(spark):
    early, late = t(2024, 2, 10), t(2024, 3, 10)
    rows = [ride(1, 1, t(2024, 1, 5)) + (early,), ride(1, 1, t(2024, 1, 5), 20) + (late,),  # corrected
            ride(2, 1, t(2024, 1, 6)) + (early,), ride(2, 1, t(2024, 1, 6, 23, 55)) + (late,),  # removed
            ride(3, 1, t(2024, 1, 7), 30) + (late,),  # added
            ride(4, 1, t(2024, 1, 8)) + (early,), ride(4, 1, t(2024, 1, 8)) + (late,),  # sent again unchanged
            ride(None, 1, t(2024, 1, 9)) + (early,)]
    report = upkeep.monthly_restatement(spark.createDataFrame(rows, LANDED))
    assert [tuple(r) for r in report.collect()] == [("2024-01", 3, 3, 10.0, 20.0, 1, 1, 1)]


def test_stock_needs_of_a_day(spark):
    day = t(2024, 1, 5)
    rows = [ride(1, 1, day + dt.timedelta(hours=h), origin=1, destination=2) for h in (8, 9)]
    rows.append(ride(3, 1, day + dt.timedelta(hours=8, minutes=10), origin=2, destination=None))  # as one bike arrives
    docks = spark.createDataFrame([(1, 1)], "station_id long, docks int")
    needs = stock.station_stock_needs(warehouse.build_rides_fact(spark.createDataFrame(rows, RAW_RIDES)), docks)
    assert sorted(map(tuple, needs.collect())) == [(1, day.date(), 2, 0, 1, False), (2, day.date(), 0, 1, None, None)]


def test_return_model_without_history_and_against_a_constant(spark):
    nobody = warehouse.build_rides_fact(spark.createDataFrame([], RAW_RIDES))
    assert models.rider_return_model(nobody).collect() == []
    # Even riders ride every month, odd ones only once.
    rows = [ride(u, u, t(2024, m, 3)) for u in range(40) for m in range(1, 6) if u % 2 == 0 or m == 1 + u % 3]
    found = models.rider_return_model(warehouse.build_rides_fact(spark.createDataFrame(rows, RAW_RIDES))).collect()
    assert len(found) == 40 and all(r.returned == (r.User_Id % 2 == 0) for r in found)
    assert sum((r.p_return - r.returned) ** 2 for r in found) / 40 < 0.1
