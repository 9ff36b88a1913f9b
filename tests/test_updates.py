"""Updated tables against full builds over the same rides."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridegrid.plans import updates, warehouse

utc = dt.timezone.utc


def rows(df):
    return sorted(map(str, df.collect()))


def assert_full_build(published, trips, stations):
    fact = warehouse.build_rides_fact(trips)
    assert rows(published.fact()) == rows(fact)
    assert rows(published.analytics()) == rows(warehouse.build_rides_analytics(fact, warehouse.build_dim_stations(stations)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return tuple(spark.read.parquet(f"{data_root}/{request.param}/{name}.parquet") for name in ("trips", "stations"))


def test_updates_equal_a_full_build(spark, tables, tmp_path):
    trips, stations = tables
    published = updates.start_warehouse(spark, str(tmp_path), stations)
    for year in 2021, 2023:
        until = dt.datetime(year, 6, 1, tzinfo=utc)
        updates.update_warehouse(published, trips, until)
        assert_full_build(published, trips.where(f"Ingested_At < timestamp '{year}-06-01'"), stations)
    before = {r.Route: r for r in published.analytics().groupBy("Route", "Avg_Ride_Duration_By_Route").count().collect()}
    report = updates.update_warehouse(published, trips).collect()
    assert_full_build(published, trips, stations)
    after = {r.Route: r for r in published.analytics().groupBy("Route", "Avg_Ride_Duration_By_Route").count().collect()}
    assert {r.Route: tuple(r)[1:] for r in report} == {
        route: (now["count"] - (old["count"] if old else 0), now["count"], old and old.Avg_Ride_Duration_By_Route, now.Avg_Ride_Duration_By_Route)
        for route, now in after.items() for old in [before.get(route)] if not old or old["count"] < now["count"]}
    files = sorted(p for p in tmp_path.glob("warehouse/**/*.parquet"))
    assert updates.update_warehouse(published, trips).isEmpty()
    assert sorted(p for p in tmp_path.glob("warehouse/**/*.parquet")) == files


def test_a_stopped_load_is_finished(spark, tables, tmp_path, monkeypatch):
    trips, stations = tables
    published = updates.start_warehouse(spark, str(tmp_path), stations)
    updates.update_warehouse(published, trips, dt.datetime(2022, 1, 1))
    renew = updates.Warehouse._renew

    def stop(self, name, *args):
        if name == "rides_analytics":
            raise KeyboardInterrupt("stopped before the earlier rides' means are renewed")
        renew(self, name, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(updates.Warehouse, "_renew", stop)
        updates.update_warehouse(published, trips, dt.datetime(2023, 1, 1))
    gained = updates.update_warehouse(published, trips)
    assert_full_build(published, trips, stations)
    # The report covers the finished load and the new one.
    landed = trips.where("Ingested_At >= timestamp '2022-01-01'")
    new = warehouse.analytics_from_raw(landed, stations).groupBy("Route").count()
    assert rows(gained.select("Route", "new_rides")) == rows(new.withColumnRenamed("count", "new_rides"))


def test_earlier_raw_rides_stay_unread(spark, tables, tmp_path):
    trips, stations = tables
    published = updates.start_warehouse(spark, str(tmp_path), stations)
    updates.update_warehouse(published, trips, dt.datetime(2023, 1, 1))
    updates.update_warehouse(published, trips.where("Ingested_At >= timestamp '2023-01-01'"))
    assert_full_build(published, trips, stations)


def test_no_rides(spark, tables, tmp_path):
    trips, stations = tables
    published = updates.start_warehouse(spark, str(tmp_path), stations)
    assert updates.update_warehouse(published, trips.limit(0)).isEmpty()
    assert updates.update_warehouse(published, trips, dt.datetime(2000, 1, 1)).isEmpty()
    updates.update_warehouse(published, trips.withColumn("Year_of_Birth", F.lit(None).cast("long")), dt.datetime(2021, 1, 1))
    assert published.fact().where("Year_of_Birth IS NOT NULL").isEmpty()
    updates.update_warehouse(published, trips)
    assert published.fact().where("Year_of_Birth IS NULL").isEmpty()
