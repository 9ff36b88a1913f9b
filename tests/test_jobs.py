"""Whole-flow jobs: rerun idempotence and recovery after a stop."""

import os

import pytest

from ridegrid.plans import ingest


@pytest.fixture(scope="module")
def small(spark, sf_small):
    def read(name):
        return spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))

    return read("ride_files"), read("trip_lines"), read("station_lines")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_table_round_trips(spark, tmp_path):
    import datetime as dt

    from ridegrid.schemas import RAW_RIDES
    from ridegrid.sources.sinks import read_monthly_table, write_monthly_table, write_ride_months
    from ridegrid.sources.tables import read_raw_rides

    t = dt.datetime
    rows = [(1, 1, "M", 1990, t(2024, 1, 5), t(2024, 1, 5, 0, 5), 1, 2),
            (2, 1, "M", None, t(2024, 2, 5), t(2024, 2, 5, 0, 5), 1, 2)]
    df = spark.createDataFrame(rows, RAW_RIDES)
    raw = str(tmp_path / "raw")
    write_ride_months(df.withColumn("year", df.Trip_starttime.cast("date").substr(1, 4).cast("int"))
                        .withColumn("month", df.Trip_starttime.cast("date").substr(6, 2).cast("int")), raw)
    assert read_raw_rides(spark, raw).columns == df.columns
    assert sorted(map(tuple, read_raw_rides(spark, raw).collect())) == sorted(map(tuple, df.collect()))
    table = str(tmp_path / "fact")
    write_monthly_table(df, table)
    write_monthly_table(df.where("Trip_Id = 2"), table)
    assert [r.Trip_Id for r in read_monthly_table(spark, table).collect()] == [2]


def test_version_merge_ignores_order_and_batches(spark, sf_small, tmp_path):
    from ridegrid.plans.quality import merge_trip_versions, merge_trip_versions_job

    trips = spark.read.parquet(os.path.join(sf_small, "trips.parquet"))
    once, quarantine = merge_trip_versions(None, trips)
    merged = None
    for part in trips.randomSplit([0.3, 0.3, 0.4], seed=5)[::-1]:
        merged, _ = merge_trip_versions(merged, part)
    assert _rows(merged) == _rows(once)
    assert quarantine.count() == trips.where("Trip_Id is null").count()
    first = merge_trip_versions_job(spark, trips, None, str(tmp_path / "v1"), str(tmp_path / "q"))
    again = merge_trip_versions_job(spark, trips, str(tmp_path / "v1"), str(tmp_path / "v2"), str(tmp_path / "q"))
    assert _rows(first) == _rows(again) == _rows(once)


def test_month_reload_rerun_is_idempotent(spark, small, tmp_path):
    manifest, lines, _ = small
    root = str(tmp_path / "raw")
    ingest.ingest_ride_files_job(spark, manifest, lines, root, str(tmp_path / "q0"))
    latest = manifest.agg({"period": "max"}).first()[0]
    first = _rows(ingest.reload_ride_months_job(spark, root, manifest, lines, [latest], str(tmp_path / "q1")))
    second = _rows(ingest.reload_ride_months_job(spark, root, manifest, lines, [latest], str(tmp_path / "q2")))
    assert first == second


def test_large_cluster_defaults_respect_explicit_settings(spark):
    from ridegrid.session import apply_large_cluster_defaults

    before = spark.conf.get("spark.sql.shuffle.partitions")
    applied = apply_large_cluster_defaults(spark)
    try:
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finally:
        for key in applied:
            spark.conf.unset(key)
