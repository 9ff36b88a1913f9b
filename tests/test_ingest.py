"""Ride and station file parsing, checked against a plain-Python parser and
against small files built here (the rows are made up for the tests)."""

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from ridegrid.plans import ingest
from ridegrid.plans.ingest import (
    detect_header_drift, ingest_ride_files, ingest_station_file, quarantine_ride_lines, reload_ride_months,
    scan_ride_manifest, validate_ride_files,
)
from ridegrid.sources.sinks import read_quarantine

NULLS = {"", "NA", "NULL", "NaN"}
ALIASES = {"Viaje_Id": "Trip_Id", "Usuario_Id": "User_Id", "Genero": "Gender", "Año_de_nacimiento": "Year_of_Birth",
           "AÃ±o_de_nacimiento": "Year_of_Birth", "Inicio_del_viaje": "Trip_starttime",
           "Fin_del_viaje": "Trip_endtime", "Origen_Id": "Origin_Id", "Destino_Id": "Destination_Id"}
INTS = ["Trip_Id", "User_Id", "Year_of_Birth", "Origin_Id", "Destination_Id"]


def py_int(v):
    if v is None:
        return None, True
    if not re.fullmatch(r"[+-]?[0-9]+(\.0)?", v):
        return None, False
    return int(v[:-2] if v.endswith(".0") else v), True


def py_ts(v):
    if v is None:
        return None, True
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", v)
    m2 = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})", v)
    try:
        if m:
            frac = (m.group(7) or "").ljust(6, "0")[:3]
            return dt.datetime(*map(int, m.groups()[:6]), int(frac) * 1000), True
        if m2:
            return dt.datetime(*map(int, m2.groups())), True
    except ValueError:
        pass
    return None, False


def py_parse(manifest, lines):
    """Plain-Python reading of the listed files: (good rows, bad (file, line, reason))."""
    listed = set(manifest.file_id)
    good, bad = [], []
    for fid, group in lines[lines.file_id.isin(listed)].groupby("file_id"):
        by_no = dict(zip(group.line_no, group.line))
        header = by_no.get(0)
        names = None
        if header is not None:
            names = next(csv.reader([re.sub("^(\u00ef\u00bb\u00bf|\ufeff)", "", header)]))
        for no, text in sorted(by_no.items()):
            if no == 0 or text == "":
                continue
            fields = next(csv.reader([text]))
            if names is None or len(fields) != len(names):
                bad.append((fid, no, "field_count"))
                continue
            raw = {}
            for name, value in zip(names, fields):
                col = ALIASES.get(name)
                if col and col not in raw:
                    raw[col] = None if value in NULLS else value
            row, reason = {}, None
            for c in INTS:
                row[c], ok = py_int(raw.get(c))
                reason = reason or (None if ok else "bad_integer")
            for c in ["Trip_starttime", "Trip_endtime"]:
                row[c], ok = py_ts(raw.get(c))
                if not ok and reason is None:
                    reason = "bad_timestamp"
            row["Gender"] = raw.get("Gender")
            if reason:
                bad.append((fid, no, reason))
            else:
                good.append(row)
    return good, bad


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return (spark.read.parquet(os.path.join(sf_mid, "ride_files.parquet")),
            spark.read.parquet(os.path.join(sf_mid, "trip_lines.parquet")))


def test_ride_lines_match_plain_python(spark, tables):
    manifest, lines = tables
    good, bad = py_parse(manifest.toPandas(), lines.toPandas())
    rides, quarantine = ingest_ride_files(manifest, lines)
    cols = ["Trip_Id", "User_Id", "Gender", "Year_of_Birth", "Trip_starttime", "Trip_endtime", "Origin_Id",
            "Destination_Id"]
    got = sorted((tuple(r[c] for c in cols) for r in rides.collect()), key=str)
    want = sorted((tuple(r[c] for c in cols) for r in good), key=str)
    assert got == want
    assert sorted((r.file_id, r.line_no, r.reason) for r in quarantine.collect()) == sorted(bad)
    assert rides.where(F.col("year") != F.year("Trip_starttime")).count() == 0


def test_scan_and_checks(spark, tables):
    manifest, lines = tables
    scanned = scan_ride_manifest(manifest, lines)
    pdf = lines.toPandas()
    assert scanned.count() == int(((pdf.line_no >= 1) & (pdf.line != "")).sum())
    assert scanned.where(~F.col("file_name").startswith("viajes_")).count() == 0
    report = validate_ride_files(manifest, lines).toPandas()
    assert len(report) == manifest.count()
    assert int(report.bad_rows.sum()) == quarantine_ride_lines(manifest, lines).count()
    assert int(report.lines.sum()) == len(pdf)
    drift = detect_header_drift(manifest, lines).toPandas()
    assert set(drift.target.dropna()) == set(ALIASES.values())


def _lines(spark, files):
    rows = [(fid, no, text) for fid, texts in files.items() for no, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def _manifest(spark, periods):
    rows = [(fid, f"file:///landing/viajes_{p}.csv", f"viajes_{p}.csv", p, dt.datetime(2030, 1, fid))
            for fid, p in periods.items()]
    return spark.createDataFrame(rows, "file_id long, url string, file_name string, period string, "
                                       "published_at timestamp")


STD = "Viaje_Id,Usuario_Id,Genero,Año_de_nacimiento,Inicio_del_viaje,Fin_del_viaje,Origen_Id,Destino_Id"


def test_file_cases(spark):
    files = {
        1: ["ï»¿" + STD.replace("Año", "AÃ±o"),
            "1,10,M,1990.0,2024-01-01 6:05,2024-01-01 06:10:00,1,2",
            "2,11,NA,NULL,2024-01-01 00:00:00.123999,2024-01-01 00:10:00,1,2",
            "",
            "3,12,F,1990.5,2024-01-01 06:00:00,2024-01-01 06:10:00,1,2",
            "4,13,F,1990,x,2024-01-01 06:10:00,1,2",
            "5,14,F,1990,2024-01-01 06:00:00,2024-01-01 06:10:00,1"],
        2: ["Viaje_Id,Usuario_Id,Genero,Año_de_nacimiento,Inicio_del_viaje,Fin_del_viaje,Destino_Id,Origen_Id,Tipo_Usuario",
            '6,15,"F",NaN,2024-02-01 06:00:00,2024-02-01 06:10:00,7,8,x',
            "7,16,,1980,2024-01-31 23:00:00,2024-01-31 23:10:00,7,8,x"],
    }
    rides, quarantine = ingest_ride_files(_manifest(spark, {1: "2024-01", 2: "2024-02"}), _lines(spark, files))
    got = {r.Trip_Id: r for r in rides.collect()}
    assert sorted(got) == [1, 2, 6, 7]
    assert got[1].Year_of_Birth == 1990 and got[1].Trip_starttime == dt.datetime(2024, 1, 1, 6, 5)
    assert got[2].Gender is None and got[2].Year_of_Birth is None
    assert got[2].Trip_starttime == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert (got[6].Origin_Id, got[6].Destination_Id) == (8, 7)  # bound by name, not position
    assert got[7].Gender is None and got[7].month == 1
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {4: "bad_integer", 5: "bad_timestamp", 6: "field_count"}


def test_reload_keeps_other_months_and_quarantines_strays(spark):
    ts = dt.datetime
    current = spark.createDataFrame(
        [(1, 1, "M", 1990, ts(2024, 1, 5), ts(2024, 1, 5, 0, 5), 1, 2, 2024, 1),
         (2, 1, "M", 1990, ts(2024, 2, 5), ts(2024, 2, 5, 0, 5), 1, 2, 2024, 2),
         (3, 1, "M", 1990, None, None, 1, 2, None, None)],
        "Trip_Id long, User_Id long, Gender string, Year_of_Birth long, Trip_starttime timestamp, "
        "Trip_endtime timestamp, Origin_Id long, Destination_Id long, year int, month int")
    files = {2: [STD, "20,1,F,1990,2024-02-07 10:00:00,2024-02-07 10:05:00,1,2",
                 "21,1,F,1990,2024-01-30 10:00:00,2024-01-30 10:05:00,1,2"]}
    result, quarantine = reload_ride_months(current, _manifest(spark, {2: "2024-02"}), _lines(spark, files), ["2024-02"])
    assert sorted(r.Trip_Id for r in result.collect()) == [1, 3, 20]
    assert [r.reason for r in quarantine.collect()] == ["outside_reload"]


def test_month_reload_job_replaces_only_chosen_months(spark, tmp_path):
    root = str(tmp_path / "raw")
    jan = {1: [STD, "1,1,F,1990,2024-01-07 10:00:00,2024-01-07 10:05:00,1,2"]}
    feb = {2: [STD, "2,1,F,1990,2024-02-07 10:00:00,2024-02-07 10:05:00,1,2"]}
    both = _lines(spark, {**jan, **feb})
    manifest = _manifest(spark, {1: "2024-01", 2: "2024-02"})
    ingest.ingest_ride_files_job(spark, manifest, both, root, str(tmp_path / "q1"))
    feb2 = {1: jan[1], 2: [STD, "3,1,F,1990,2024-02-08 10:00:00,2024-02-08 10:05:00,1,2",
                           "4,1,F,1990,2024-01-09 10:00:00,2024-01-09 10:05:00,1,2"]}
    out = ingest.reload_ride_months_job(spark, root, manifest, _lines(spark, feb2), ["2024-02"], str(tmp_path / "q2"))
    assert sorted(r.Trip_Id for r in out.collect()) == [1, 3]
    assert spark.read.parquet(str(tmp_path / "q2")).collect()[0].reason == "outside_reload"


def test_station_file(spark):
    rows = ["name,obcn,location,latitude,longitude,status,id",
            '"(NTE-060) Plaza ""El Encino""",NTE-060,NORTE,23.6,-102.0,IN_SERVICE,412',
            '"(PTE-059) Ceiba, esquina",PTE-059,PONIENTE,NA,-102.0,IN_SERVICE,404',
            "(SUR-001) Jardín,SUR-001,SUR,23.5,-102.1,IN_SERVICE,",
            "(SUR-002) Corto,SUR-002",
            "(SUR-003) Mal,SUR-003,SUR,norte,-102.1,IN_SERVICE,9",
            ""]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_no long, line string")
    stations, rejected = ingest_station_file(lines)
    got = {r.id: r for r in stations.collect()}
    assert got[412].name == '(NTE-060) Plaza "El Encino"' and got[412].latitude == 23.6
    assert got[404].name == "(PTE-059) Ceiba, esquina" and got[404].latitude is None
    assert {r.line_no: r.reason for r in rejected.collect()} == {3: "bad_id", 4: "field_count", 5: "bad_coordinate"}


def test_validation_counts_per_file(spark, tables):
    manifest, lines = tables
    mp, lp = manifest.toPandas(), lines.toPandas()
    good, bad = py_parse(mp, lp)
    report = {r.file_id: r for r in validate_ride_files(manifest, lines).collect()}
    periods = dict(zip(mp.file_id, mp.period))
    for fid, group in lp.groupby("file_id"):
        r = report[fid]
        assert r.lines == len(group)
        assert r.blank_lines == int((group.line == "").sum())
        assert r.bad_rows == sum(1 for b in bad if b[0] == fid)
        header = group[group.line_no == 0].line.iloc[0]
        assert r.has_bom == header.startswith(("\u00ef\u00bb\u00bf", "\ufeff"))
    goods = validate_ride_files(manifest, lines).agg(F.sum("good_rows"), F.sum("stray_rows")).first()
    assert goods[0] == len(good)
    strays = 0
    for fid in mp.file_id:
        rows, _ = py_parse(mp[mp.file_id == fid], lp[lp.file_id == fid])
        strays += sum(1 for g in rows if g["Trip_starttime"] is not None
                      and g["Trip_starttime"].strftime("%Y-%m") != periods[fid])
    assert goods[1] == strays


def test_empty_first_field_is_a_field(spark):
    """In a header, a ride line and a station line; all lines are made up."""
    rides, quarantine = ingest_ride_files(_manifest(spark, {1: "2024-01", 2: "2024-01"}), _lines(spark, {
        1: [STD, ",10,M,1990,2024-01-01 06:00:00,2024-01-01 06:10:00,1,2"],
        2: ["," + STD, ",7,10,M,1990,2024-01-01 06:00:00,2024-01-01 06:10:00,1,2"]}))
    assert sorted((r.Trip_Id or 0, r.User_Id) for r in rides.collect()) == [(0, 10), (7, 10)]
    assert quarantine.count() == 0
    lines = ["name,obcn,location,latitude,longitude,status,id", ",NTE-1,NORTE,23.6,-102.0,IN_SERVICE,171", ",,,,,,9"]
    stations, rejected = ingest_station_file(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    assert sorted((r.id, r.name, r.obcn) for r in stations.collect()) == [(9, None, None), (171, None, "NTE-1")]
    assert rejected.count() == 0


def test_reload_empties_a_month_and_keeps_other_files_quarantine(spark, tmp_path):
    root, bad = str(tmp_path / "raw"), str(tmp_path / "bad")
    ride = "{},1,F,1990,2024-0{}-07 10:00:00,2024-0{}-07 10:05:00,1,2"
    manifest = _manifest(spark, {1: "2024-01", 2: "2024-02"})
    first = {1: [STD, ride.format(1, 1, 1), "too,few"], 2: [STD, ride.format(2, 2, 2), "also,too,few"]}
    ingest.ingest_ride_files_job(spark, manifest, _lines(spark, first), root, bad)
    now = _lines(spark, {1: first[1], 2: [STD, ""]})
    for _ in range(2):  # a rerun changes nothing
        out = ingest.reload_ride_months_job(spark, root, manifest, now, ["2024-02"], bad)
        assert [r.Trip_Id for r in out.collect()] == [1]
        assert [(r.file_id, r.line) for r in read_quarantine(spark, bad).collect()] == [(1, "too,few")]


def test_values_are_judged_as_written(spark):
    """Made-up lines whose values end in a carriage return or another line end."""
    ride = ["1", "10", "M", "1990", "2024-01-01 06:00:00", "2024-01-01 06:10:00", "1", "2"]
    lines, reasons = [STD], {}
    for i, end in [(i, end) for i in (0, 3, 4, 5, 7) for end in ("\r", "\n", "\u2028", "\x85")]:
        reasons[len(lines)] = "bad_timestamp" if i in (4, 5) else "bad_integer"
        lines.append(",".join([*ride[:i], ride[i] + end, *ride[i + 1:]]))
    lines += [",".join([*ride[:2], "M\r", *ride[3:]]), ",".join([*ride[:2], '"M"', *ride[3:7], '"2"\r'])]
    reasons[len(lines) - 1] = "bad_integer"  # text behind the closing quote makes it no quoted field
    rides, quarantine = ingest_ride_files(_manifest(spark, {1: "2024-01"}), _lines(spark, {1: lines}))
    assert {r.line_no: r.reason for r in quarantine.collect()} == reasons
    assert [r.Gender for r in rides.collect()] == ["M\r"]

    header = "id,name,latitude,longitude,obcn,location,status"
    places = [header, "1\r,a,1,1,c,d,e", "2,a,1.5\r,1,c,d,e", "3,a,1,1.5\n,c,d,e", "4,a,1,1,c,d,e\r"]
    stations, rejected = ingest_station_file(spark.createDataFrame(list(enumerate(places)), "line_no long, line string"))
    assert {r.line_no: r.reason for r in rejected.collect()} == {1: "bad_id", 2: "bad_coordinate", 3: "bad_coordinate"}
    assert [(r.id, r.status) for r in stations.collect()] == [(4, "e\r")]


def test_all_columns_are_kept(spark, tables, tmp_path):
    ride = "{},10,M,1990,2024-01-01 06:00:00,2024-01-01 06:10:00,1,2"
    files = {  # made-up headers: no further field, several with a repeated name, a misspelt known one
        1: [STD, ride.format(1)],
        2: ["\ufeff\"Bici, tipo\"," + STD + ",x,X ,x", '"e ""1""",' + ride.format(2) + ", a,NA,", "," + ride.format(3) + ",NaN,b ,c", "bad"],
        3: [STD.replace("Genero", "genero"), ride.format(4)]}
    manifest = _manifest(spark, {1: "2024-01", 2: "2024-01", 3: "2024-01"})
    roots = str(tmp_path / "rides"), str(tmp_path / "bad")
    for _ in range(2):
        rides = ingest.ingest_all_ride_columns_job(spark, manifest, _lines(spark, files), *roots)
        assert {(r.file_id, r.line_no): (r.Trip_Id, r.Gender, [tuple(e) for e in r.extras]) for r in rides.collect()} == {
            (1, 1): (1, "M", []),
            (2, 1): (2, "M", [("Bici, tipo", 'e "1"'), ("x", " a"), ("X ", None), ("x", None)]),
            (2, 2): (3, "M", [("Bici, tipo", None), ("x", None), ("X ", "b "), ("x", "c")]),
            (3, 1): (4, None, [("genero", "M")])}
        assert [r.line for r in read_quarantine(spark, roots[1]).collect()] == ["bad"]
    with pytest.raises(FileNotFoundError, match="2024-09"):
        ingest.ingest_all_ride_columns_job(spark, _manifest(spark, {9: "2024-09"}), _lines(spark, files), *roots)

    manifest, lines = tables
    plain, _ = ingest_ride_files(manifest, lines)
    whole = ingest.ingest_all_ride_columns_job(spark, manifest, lines, str(tmp_path / "all"), str(tmp_path / "all-bad"))
    columns = [c for c in plain.columns if c not in ("year", "month")]
    assert sorted(map(str, whole.select(columns).collect())) == sorted(map(str, plain.select(columns).collect()))
