"""Hand-worked edge cases of the cleaning, station and route rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridegrid.plans.warehouse import build_dim_stations, build_rides_analytics, build_rides_fact
from ridegrid.schemas import RAW_RIDES, RAW_STATIONS

STATIONS = [
    (1, "(AAA-001) Plaza Norte", "AAA-001", "CENTRO", 20.67, -103.35, "IN_SERVICE"),
    (2, "(AAA-002)Jardín (Sur)", "AAA-002", "CENTRO", 20.68, -103.36, "IN_SERVICE"),
    (3, "Sin prefijo", "BBB-003", "PONIENTE", 20.69, -103.37, "NOT_IN_SERVICE"),
    (4, None, None, "PONIENTE", None, None, "IN_SERVICE"),
    (5, "(AAA-001)", "AAA-001", "CENTRO", 20.67, -103.35, "IN_SERVICE"),
]


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


RIDES = [
    (1, 10, "M", 1990, "2024-01-05 08:00:00", "2024-01-05 08:10:00", 1, 2),
    (2, 11, None, None, "2024-02-05 09:00:00", "2024-02-05 09:10:09", 5, 2),
    (3, 12, "F", 1985, "2024-01-31 23:55:00", "2024-02-01 00:05:00", 1, 2),
    (4, 13, "F", 2000, "2024-01-06 00:00:00", "2024-01-06 23:59:00", 2, 1),
    (5, 14, "M", 1970, "2024-01-07 00:02:00", "2024-01-06 23:57:00", 3, 3),
    (6, 15, "M", 1995, "2024-01-08 10:00:00", None, 1, 2),
    (7, 16, "F", 1980, "2024-01-09 10:00:00", "2024-01-09 10:00:20", 99, 1),
    (8, 17, "M", 1999, "2023-12-31 12:00:00", "2023-12-31 12:04:00", 4, 1),
    (9, 18, "F", 1988, "2024-01-10 12:00:00.900", "2024-01-10 12:08:00.100", 2, 4),
    (10, 19, "M", 1975, "2024-01-11 07:00:00", "2024-01-11 07:00:00", 1, None),
    (11, 20, "F", 1964, None, "2024-01-12 07:00:00", 1, 2),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r[:4] + (ts(r[4]), ts(r[5])) + r[6:] for r in RIDES]
    return spark.createDataFrame(rows, RAW_RIDES)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame(STATIONS, RAW_STATIONS)


def test_station_names(stations):
    got = {r.id: r.station_name for r in build_dim_stations(stations).collect()}
    assert got == {1: "Plaza Norte", 2: "Jardín (Sur)", 3: "Juan Manuel / C.General Coronado",
                   4: None, 5: "Juan Manuel / C.General Coronado"}


def test_fact_rules(raw):
    fact = {r.Trip_Id: r for r in build_rides_fact(raw).collect()}
    assert sorted(fact) == [1, 2, 4, 5, 7, 8, 9, 10]
    assert fact[2].Gender == "NOT_SPECIFIED"
    assert fact[2].Year_of_Birth == 1984  # truncated mean over all rows, before the filter
    durations = {k: v.Duration_Mins for k, v in fact.items()}
    assert durations == {1: 10.0, 2: 10.15, 4: 1439.0, 5: -5.0, 7: 0.33, 8: 4.0, 9: 8.0, 10: 0.0}


def test_empty_string_gender_stays(spark):
    rows = [(1, 1, "", 1990, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:10:00"), 1, 1)]
    fact = build_rides_fact(spark.createDataFrame(rows, RAW_RIDES)).collect()
    assert fact[0].Gender == ""


def test_no_birth_years_stays_null(spark):
    rows = [(1, 1, "M", None, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:10:00"), 1, 1)]
    fact = build_rides_fact(spark.createDataFrame(rows, RAW_RIDES)).collect()
    assert fact[0].Year_of_Birth is None


def test_analytics_routes_and_means(raw, stations):
    out = build_rides_analytics(build_rides_fact(raw), build_dim_stations(stations))
    got = {r.Trip_Id: (r.Duration_Mins, r.Route, r.Avg_Ride_Duration_By_Route) for r in out.collect()}
    assert got == {
        1: (10.0, "AAA-001 to AAA-002", 10.08),
        2: (10.15, "AAA-001 to AAA-002", 10.08),
        4: (1439.0, "AAA-002 to AAA-001", 1439.0),
        5: (-5.0, "BBB-003 to BBB-003", -5.0),
        8: (4.0, None, 6.0),
        9: (8.0, None, 6.0),
    }
    assert out.columns[-2:] == ["Route", "Avg_Ride_Duration_By_Route"]


def test_duplicate_station_id_multiplies_trips(spark, raw, stations):
    doubled = stations.unionByName(stations.where(F.col("id") == 2))
    out = build_rides_analytics(build_rides_fact(raw), build_dim_stations(doubled))
    counts = {r.Trip_Id: r["count"] for r in out.groupBy("Trip_Id").count().collect()}
    assert counts[1] == 2 and counts[4] == 2 and counts[5] == 1


def test_results_ignore_partitioning(raw, stations):
    a = build_rides_analytics(build_rides_fact(raw.repartition(7)), build_dim_stations(stations.repartition(3)))
    b = build_rides_analytics(build_rides_fact(raw.coalesce(1)), build_dim_stations(stations.coalesce(1)))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
