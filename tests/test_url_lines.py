"""Reading monthly files by URL (local file URLs, no network)."""

import datetime as dt

import pytest

from ridegrid.plans.ingest import ingest_ride_files
from ridegrid.sources.url_lines import manifest_lines

HEADER = "Viaje_Id,Usuario_Id,Genero,AÃ±o_de_nacimiento,Inicio_del_viaje,Fin_del_viaje,Origen_Id,Destino_Id"


def _write(path, lines, encoding):
    path.write_bytes(("\n".join(lines) + "\n").encode(encoding))
    return path.as_uri()


def test_reads_files_by_url(spark, tmp_path):
    # Made-up monthly files: one UTF-8 header read as Latin-1, one true Latin-1 body.
    a = _write(tmp_path / "viajes_2024_01.csv",
               [HEADER, "1,10,M,1990,2024-01-05 08:00:00,2024-01-05 08:10:00,1,2"], "latin-1")
    b = _write(tmp_path / "viajes_2024_02.csv",
               ["Viaje_Id,Usuario_Id,Genero,Año_de_nacimiento,Inicio_del_viaje,Fin_del_viaje,Origen_Id,Destino_Id",
                "2,11,F,1985,2024-02-05 09:00:00,2024-02-05 09:10:09,5,2"], "latin-1")
    manifest = spark.createDataFrame(
        [(1, a, "viajes_2024_01.csv", "2024-01", dt.datetime(2024, 2, 3)),
         (2, b, "viajes_2024_02.csv", "2024-02", dt.datetime(2024, 3, 3))],
        "file_id long, url string, file_name string, period string, published_at timestamp")
    lines = manifest_lines(spark, manifest)
    assert lines.rdd.getNumPartitions() >= 1
    rows, bad = ingest_ride_files(manifest, lines)
    got = {r.Trip_Id: r.Year_of_Birth for r in rows.collect()}
    assert got == {1: 1990, 2: 1985} and bad.count() == 0


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    texts = ["a\r", "", "b\r\rc", "\x85d\x0b", "e\x1c", "no line feed\r"]
    (tmp_path / "odd.csv").write_bytes("\n".join(texts).encode("latin-1"))
    manifest = spark.createDataFrame([(4, (tmp_path / "odd.csv").as_uri())], "file_id long, url string")
    assert sorted(map(tuple, manifest_lines(spark, manifest).collect())) == [(4, i, text) for i, text in enumerate(texts)]


def test_missing_url_fails_by_name(spark, tmp_path):
    url = (tmp_path / "absent.csv").as_uri()
    manifest = spark.createDataFrame([(1, url, "absent.csv", "2024-01", dt.datetime(2024, 2, 3))],
                                     "file_id long, url string, file_name string, period string, "
                                     "published_at timestamp")
    with pytest.raises(Exception, match="absent.csv"):
        manifest_lines(spark, manifest).collect()
