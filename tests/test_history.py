"""Station snapshot diff and history against plain-Python set logic."""

import datetime as dt
import os

import pytest

from ridegrid.plans import stations as st
from ridegrid.plans.ingest import ingest_station_file
from ridegrid.schemas import STATION_COLUMNS

COMPARED = ["name", "obcn", "location", "latitude", "longitude", "status"]


@pytest.fixture(scope="module")
def snapshots(spark, data_root):
    folder = os.path.join(data_root, "odd")
    old, _ = ingest_station_file(spark.read.parquet(os.path.join(folder, "station_lines.parquet")))
    new = spark.read.parquet(os.path.join(folder, "stations.parquet"))
    return old, new


def _rows(df):
    return {tuple(r[c] for c in STATION_COLUMNS) for r in df.collect()}


def test_diff_matches_set_logic(snapshots):
    old, new = snapshots
    o, n = _rows(old), _rows(new)
    ids = {r[0] for r in o} | {r[0] for r in n}
    want = {}
    for i in ids:
        a = {r for r in o if r[0] == i}
        b = {r for r in n if r[0] == i}
        if a == b:
            continue
        if not a:
            want[i] = ("added", None)
        elif not b:
            want[i] = ("removed", None)
        else:
            cols = None
            if len(a) == 1 and len(b) == 1:
                (x,), (y,) = a, b
                cols = [c for k, c in enumerate(COMPARED, start=1) if x[k] != y[k]]
            want[i] = ("changed", cols)
    got = {r.id: (r.change, r.changed_columns) for r in st.station_snapshot_diff(old, new).collect()}
    assert got == want


def test_history_matches_set_logic(snapshots):
    old, new = snapshots
    o, n = _rows(old), _rows(new)
    d1, d2 = dt.date(2023, 9, 1), dt.date(2024, 3, 1)
    want = set()
    for v in o | n:
        start = d1 if v in o else d2
        end = d2 if (v in o and v not in n) else None
        want.add(v + (start, end, end is None))
    got = st.station_history_scd2([(old, d1), (new, d2)]).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_stored_history_merges_like_the_snapshots_at_once(spark, snapshots, tmp_path):
    old, new = snapshots
    d1, d2 = dt.date(2023, 9, 1), dt.date(2024, 3, 1)
    st.merge_station_history_job(spark, old, d1, None, f"{tmp_path}/1")
    merged = st.merge_station_history_job(spark, new, d2, f"{tmp_path}/1", f"{tmp_path}/2")
    whole = st.station_history_scd2([(old, d1), (new, d2)])
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()
