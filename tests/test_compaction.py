"""Compaction keeps every row, also when it is stopped, and settles after one run."""

import datetime as dt

import pytest

from ridegrid.plans import compaction
from ridegrid.schemas import RAW_RIDES

t = dt.datetime


@pytest.fixture
def dataset(spark, tmp_path):
    """Three loads: January in three files, February in one, rides without a start in two."""
    starts = [[t(2024, 1, 5), t(2024, 1, 5), None], [t(2024, 1, 6), t(2024, 2, 1)], [t(2024, 1, 6), None]]
    for load in starts:
        rows = [(1, i, "M", 1990, s, s, 1, 2) for i, s in enumerate(load)]
        (spark.createDataFrame(rows, RAW_RIDES).selectExpr("*", "year(Trip_starttime) AS year", "month(Trip_starttime) AS month")
              .coalesce(1).write.mode("append").partitionBy("year", "month").parquet(f"{tmp_path}/rides"))
    return f"{tmp_path}/rides", f"{tmp_path}/work"


def rows(df):
    return sorted(map(str, df.select("year", *RAW_RIDES.names).collect()))


def test_files_are_merged_once(spark, dataset, tmp_path):
    before = rows(spark.read.parquet(dataset[0]))
    untouched = list(tmp_path.glob("rides/year=2024/month=2/*.parquet"))
    report = compaction.compact_ride_files(spark, *dataset, bytes_at_once=1)
    assert sorted(map(tuple, report.collect()), key=str) == [(2024, 1, 4, 3, 1), (2024, 2, 1, 1, 1), (None, None, 2, 2, 1)]
    assert rows(spark.read.parquet(dataset[0])) == rows(compaction.read_rides_safely(spark, *dataset)) == before
    files = sorted(tmp_path.glob("rides/**/*.parquet"))
    assert set(untouched) < set(files) and len(files) == 3
    again = compaction.compact_ride_files(spark, *dataset)
    assert sorted(map(tuple, again.collect()), key=str) == [(2024, 1, 4, 1, 1), (2024, 2, 1, 1, 1), (None, None, 2, 1, 1)]
    assert sorted(tmp_path.glob("rides/**/*.parquet")) == files


@pytest.mark.parametrize("stop_at", range(5))
def test_a_stop_loses_and_doubles_nothing(spark, dataset, monkeypatch, stop_at):
    """Stops before each write; one that replaces partitions first leaves them empty, as a stop half-way could."""
    before, write, log = rows(spark.read.parquet(dataset[0])), compaction._write_merged, compaction.Compaction._write_log
    steps = iter(range(10))

    def next_step():
        if next(steps) == stop_at:
            raise KeyboardInterrupt

    def stopping_write(merged, partitions, root, mode):
        try:
            next_step()
        except KeyboardInterrupt:
            if mode == "dynamic":
                write(merged.where("User_Id = 0"), partitions, root, mode)
            raise
        write(merged, partitions, root, mode)

    def stopping_log(self, entries):
        next_step()
        log(self, entries)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "_write_merged", stopping_write)
        patch.setattr(compaction.Compaction, "_write_log", stopping_log)
        compaction.compact_ride_files(spark, *dataset)
    assert rows(compaction.read_rides_safely(spark, *dataset)) == before
    report = compaction.compact_ride_files(spark, *dataset).collect()
    assert {r.files_after for r in report} == {1} and rows(spark.read.parquet(dataset[0])) == before


def test_changed_rows_keep_the_old_files(spark, dataset, monkeypatch):
    before, write = rows(spark.read.parquet(dataset[0])), compaction._write_merged
    monkeypatch.setattr(compaction, "_write_merged", lambda merged, *rest: write(merged.where("User_Id = 0"), *rest))
    with pytest.raises(RuntimeError, match="2024, 1"):
        compaction.compact_ride_files(spark, *dataset)
    assert rows(spark.read.parquet(dataset[0])) == before


def test_large_partitions_keep_several_files(spark, dataset, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_BYTES", 3000)
    sizes = {place.name: sum(f.stat().st_size for f in place.glob("*.parquet")) for place in tmp_path.glob("rides/year=2024/*")}
    report = {r.month: r for r in compaction.compact_ride_files(spark, *dataset).collect()}
    assert report[1].files_after <= 1 + sizes["month=1"] // 3000 and report[1].row_count == 4
