"""Per-rider ordered reports give the same rows whether heavy riders are
split by day or by hour."""

import os

import pytest

from oracle import assert_same_rows
from ridegrid.plans import riders, warehouse
from ridegrid.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("hot_rows, bucket", [(1, "hour"), (40, "day")])
def test_hour_split_keeps_results(spark, folder, hot_rows, bucket):
    trips = Tables(spark, folder).trips
    fact = warehouse.build_rides_fact(trips)
    assert_same_rows(riders.user_trip_gaps(trips, hot_rows=hot_rows), folder, riders.USER_TRIP_GAPS_SQL)
    assert_same_rows(riders.user_sessions(fact, bucket=bucket), folder, riders.USER_SESSIONS_SQL)
    assert_same_rows(riders.chained_trips(fact, hot_rows=hot_rows), folder, riders.CHAINED_TRIPS_SQL)
