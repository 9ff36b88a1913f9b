"""Streaming jobs over a few rides, checked by hand; each job restarts from its checkpoint between steps.

All rides, riders and files here are made up for the tests.
"""

import datetime as dt

import pytest
from ridegrid.streaming import alerts, departures, files, landing, routes, sessions

TRIPS = ("Trip_Id long, User_Id long, Gender string, Year_of_Birth long, Trip_starttime timestamp, "
         "Trip_endtime timestamp, Origin_Id long, Destination_Id long, Ingested_At timestamp")
ONCE = {"availableNow": True}
FEB, MAR = dt.datetime(2024, 2, 3), dt.datetime(2024, 3, 4)
# A later ride than all others, which closes their windows.
CLOSING = (99, 99, None, None, dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 1), 99, 99, dt.datetime(2030, 1, 2))


def ride(trip, user, start, end, landed, origin=10, destination=11):
    """A ride of 10 January 2024; times are given as hours and minutes."""
    day = dt.datetime(2024, 1, 10)
    at = [None if t is None else day.replace(hour=t[0], minute=t[1]) for t in (start, end)]
    return (trip, user, None, None, *at, origin, destination, landed)


@pytest.fixture
def play(spark, tmp_path):
    """Run a job over rows that arrive in steps."""
    def run(steps, schema, start):
        for rows in steps:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
            queries = start(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"))
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()
    return run


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_landing_keeps_first_arrivals(spark, tmp_path, play):
    first = ride(1, 6, (8, 0), (8, 20), FEB)
    no_id = ride(None, 5, (8, 0), (8, 20), FEB)
    second = ride(2, 5, (9, 0), (9, 5), MAR)
    play([[ride(1, 5, (8, 0), (8, 30), FEB), first, ride(1, None, (9, 0), (9, 9), FEB), no_id, no_id],
          [ride(1, 7, (8, 0), (8, 25), MAR), second, second, no_id]],
         TRIPS, lambda s: landing.land_trips(s, f"{tmp_path}/out", f"{tmp_path}/ck", ONCE))
    assert rows_of(landing.landed_trips(spark, f"{tmp_path}/out")) == sorted([first, no_id, no_id, no_id, second], key=str)


def test_landing_batch_that_runs_again_replaces_its_rows(spark, tmp_path):
    land = landing._land_batch(f"{tmp_path}/out")
    one, two = ride(1, 5, (8, 0), (8, 20), FEB), ride(2, 5, (9, 0), (9, 5), MAR)
    land(spark.createDataFrame([one], TRIPS), 0)
    for _ in range(2):
        land(spark.createDataFrame([two, ride(1, 9, (8, 0), (8, 20), MAR)], TRIPS), 1)
    land(spark.createDataFrame([one], TRIPS), 0)
    assert rows_of(landing.landed_trips(spark, f"{tmp_path}/out")) == [one, two]


def test_departures_count_until_45_days_after_the_hour(spark, tmp_path, play):
    hour_end = dt.datetime(2024, 1, 10, 9)
    last_moment = hour_end + dt.timedelta(days=45)
    play([[ride(1, 5, (8, 0), (8, 20), FEB), ride(2, 5, (8, 59), (9, 5), FEB), ride(3, 5, None, (9, 5), FEB)],
          [ride(4, 5, (8, 10), (8, 20), last_moment), ride(5, 5, (8, 10), (8, 20), last_moment + dt.timedelta(seconds=1)),
           ride(6, 5, (9, 0), (9, 20), last_moment, origin=None)],
          [CLOSING]],
         TRIPS, lambda s: departures.run_hourly_departures(s, f"{tmp_path}/out", f"{tmp_path}/late", f"{tmp_path}/ck",
                                                           trigger=ONCE))
    got = spark.read.parquet(f"{tmp_path}/out")
    assert rows_of(got) == [(10, dt.datetime(2024, 1, 10, 8), hour_end, 3)]
    assert [r.Trip_Id for r in spark.read.parquet(f"{tmp_path}/late").collect()] == [5]


def test_a_ride_dated_ahead_closes_no_window(spark, tmp_path, play):
    ahead = list(ride(1, 5, (8, 0), (8, 20), FEB))
    ahead[4] = dt.datetime(2025, 1, 10, 8)
    play([[tuple(ahead), ride(2, 5, (8, 0), (8, 20), FEB)], [ride(3, 5, (8, 30), (8, 40), FEB + dt.timedelta(hours=1))],
          [ride(4, 5, (8, 50), (8, 55), dt.datetime(2024, 2, 24))], [CLOSING]],
         TRIPS, lambda s: departures.run_hourly_departures(s, f"{tmp_path}/out", f"{tmp_path}/late", f"{tmp_path}/ck", trigger=ONCE))
    assert rows_of(spark.read.parquet(f"{tmp_path}/out").select("window_start", "departures")) == [
        (dt.datetime(2024, 1, 10, 8), 3), (dt.datetime(2025, 1, 10, 8), 1)]


def test_sessions_end_30_minutes_after_the_last_ride(spark, tmp_path, play):
    play([[ride(1, 7, (8, 0), (8, 40), FEB), ride(2, 8, (8, 0), (8, 5), FEB)],
          [ride(3, 7, (8, 45), (8, 50), MAR), ride(4, 7, (9, 21), (9, 30), MAR), ride(5, None, (8, 0), (8, 5), MAR)],
          [CLOSING]],
         TRIPS, lambda s: sessions.run_rider_sessions(s, f"{tmp_path}/out", f"{tmp_path}/ck", ONCE))
    day = dt.datetime(2024, 1, 10)
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [
        (7, day.replace(hour=8), day.replace(hour=8, minute=50), 2),
        (7, day.replace(hour=9, minute=21), day.replace(hour=9, minute=30), 1),
        (8, day.replace(hour=8), day.replace(hour=8, minute=5), 1)]


def test_alerts_from_35_days_after_the_month(spark, tmp_path, play):
    limit = dt.datetime(2024, 2, 1) + dt.timedelta(days=35)
    late = ride(2, 5, (8, 0), (8, 20), limit + dt.timedelta(seconds=1))
    play([[ride(1, 5, (8, 0), (8, 20), limit), ride(3, 5, None, (8, 20), FEB)], [late, late]],
         TRIPS, lambda s: alerts.run_late_trip_alerts(s, f"{tmp_path}/out", f"{tmp_path}/ck", trigger=ONCE))
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [
        (2, late[4], late[8], 35), (2, late[4], late[8], 35), (3, None, FEB, None)]


def test_route_means_run_over_all_rides(spark, tmp_path, play):
    dim = spark.createDataFrame([(10, "A-1"), (11, "B-2"), (12, None)], "id long, obcn string")
    play([[ride(1, 5, (8, 0), (8, 10), FEB), ride(2, 5, (8, 0), (8, 7), FEB, destination=12)],
          [ride(3, 5, (8, 0), (8, 20), MAR), ride(4, 5, (8, 0), (8, 20), MAR, destination=77)]],
         TRIPS, lambda s: routes.run_route_running_mean(s, dim, f"{tmp_path}/out", f"{tmp_path}/ck", ONCE))
    assert rows_of(routes.current_route_means(spark, f"{tmp_path}/out")) == [("A-1 to B-2", 2, 15.0), (None, 1, 7.0)]
