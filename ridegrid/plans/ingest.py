"""Landing of the monthly ride files and the station snapshot.

The monthly files arrive as text lines ``trip_lines(file_id, line_no, line)``
described by the manifest ``ride_files``; the station snapshot arrives as
``station_lines(line_no, line)``.  All listed files are parsed in one load,
bad lines are quarantined with a reason, and raw rides are written by start
``year`` and ``month`` replacing only the months present in the load.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.timefns import month_label
from ridegrid.operators.joins import size_checked_broadcast
from ridegrid.schemas import RAW_RIDE_DATASET_COLUMNS, RIDE_COLUMNS
from ridegrid.session import fresh_run_dir, pin_utc
from ridegrid.sources.ride_csv import (
    RIDE_HEADER_ALIASES, bad_lines, file_name_from_url, good_rides, header_bindings, header_form,
    parse_ride_lines, require_listed_files,
)
from ridegrid.sources.csv_lines import csv_fields, file_headers, strip_bom
from ridegrid.sources.sinks import clear_partition, write_quarantine, write_ride_months, write_snapshot
from ridegrid.sources.station_csv import accepted_stations, parse_station_lines, rejected_station_lines
from ridegrid.sources.tables import Tables


# --------------------------------------------------------------------------- manifest scan

def scan_ride_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty data lines of every listed file, tagged with the file name
    (last segment of its URL), nominal period and header line as written."""
    files = manifest.select("file_id", file_name_from_url(F.col("url")).alias("file_name"), "period")
    headers = lines.where(F.col("line_no") == 0).select("file_id", F.col("line").alias("header"))
    files = files.join(headers.dropDuplicates(["file_id"]), "file_id", "left")
    side, _ = size_checked_broadcast(files)
    data = lines.where((F.col("line_no") >= 1) & (F.col("line") != ""))
    return (data.join(side, "file_id", "inner")
                .select("file_id", "file_name", "period", "line_no", "header", "line"))


def run_scan_ride_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every listed monthly file, tagged with file name, period and header."""
    t = Tables(spark, data_dir)
    require_listed_files(t.ride_files, t.trip_lines)
    return scan_ride_manifest(t.ride_files, t.trip_lines)


# --------------------------------------------------------------------------- ride ingest

def ingest_ride_files(manifest: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse all listed files; returns (raw rides, quarantine)."""
    parsed = parse_ride_lines(manifest, lines)
    return good_rides(parsed), bad_lines(parsed)


def ingest_ride_files_job(spark: SparkSession, manifest: DataFrame, lines: DataFrame,
                          raw_root: str, quarantine_root: str) -> DataFrame:
    """Load every listed file in one pass and write it.

    A listed file with no lines fails the job by URL before anything is
    written.  Raw rides replace only the year-month partitions present in the
    load; other months stay.  Returns the raw dataset as written.
    """
    pin_utc(spark)
    headers = file_headers(lines).persist()
    require_listed_files(manifest, lines, headers)
    parsed = parse_ride_lines(manifest, lines, headers=headers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_ride_months(good_rides(parsed), raw_root)
        write_quarantine(bad_lines(parsed), manifest.select("file_id"), quarantine_root)
    finally:
        parsed.unpersist()
        headers.unpersist()
    return read_raw_rides(spark, raw_root)


def read_raw_rides(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw ride dataset with its ``year``/``month`` partition columns."""
    return spark.read.parquet(raw_root).select(*RAW_RIDE_DATASET_COLUMNS)


def run_ingest_ride_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every listed file, write raw rides and quarantine under a fresh run folder, return the raw rides."""
    t = Tables(spark, data_dir)
    run = fresh_run_dir(spark, "ingest")
    return ingest_ride_files_job(spark, t.ride_files, t.trip_lines, f"{run}/raw/rides", f"{run}/quarantine/rides")


ALL_RIDE_COLUMNS = ["file_id", "line_no", *RIDE_COLUMNS, "extras"]


def ingest_all_ride_columns_job(spark: SparkSession, manifest: DataFrame, lines: DataFrame,
                                raw_root: str, quarantine_root: str) -> DataFrame:
    """Load every listed file as :func:`ingest_ride_files_job` does, with all its columns.

    ``extras`` lists name and text of the fields that the raw schema doesn't know,
    in header order, so a file may bring new ones without a change here.  Each ride
    keeps the file and line it comes from.
    """
    pin_utc(spark)
    headers = file_headers(lines).persist()
    require_listed_files(manifest, lines, headers)
    parsed = parse_ride_lines(manifest, lines, headers=headers, keep_others=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_ride_months(parsed.where(F.col("reason").isNull()).select(*ALL_RIDE_COLUMNS, "year", "month"), raw_root)
        write_quarantine(bad_lines(parsed), manifest.select("file_id"), quarantine_root)
    finally:
        parsed.unpersist()
        headers.unpersist()
    return spark.read.parquet(raw_root).select(*ALL_RIDE_COLUMNS)


def run_ingest_all_ride_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listed file with all its columns under a fresh run folder, return the rides."""
    t = Tables(spark, data_dir)
    run = fresh_run_dir(spark, "ingest-all")
    return ingest_all_ride_columns_job(spark, t.ride_files, t.trip_lines, f"{run}/raw/rides", f"{run}/quarantine/rides")


def quarantine_ride_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    return bad_lines(parse_ride_lines(manifest, lines))


def run_quarantine_ride_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line the ride ingest rejects, with the reason."""
    t = Tables(spark, data_dir)
    return quarantine_ride_lines(t.ride_files, t.trip_lines)


# --------------------------------------------------------------------------- file checks

def validate_ride_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: line counts, parse outcome, header form and strays.

    One pass over the data lines: each is classified, then counts are
    partially aggregated per file and attached to the manifest together with
    the header (line 0) of each file.
    """
    headers = file_headers(lines)
    parsed = parse_ride_lines(manifest, lines, include_blank=True, headers=headers)
    per_file_data = parsed.groupBy("file_id").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("line") == "").alias("blank_data_lines"),
        F.count_if(F.col("reason").isNull()).alias("good_rows"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank")).alias("bad_rows"),
        F.count_if(F.col("reason").isNull()
                   & (month_label(F.col("Trip_starttime")) != F.col("period"))).alias("stray_rows"),
    )
    # Line 0 comes from the header bindings, so the lines are read only once.
    bindings = header_bindings(manifest, headers).select("file_id", "header", "has_bom")
    out = (manifest.select("file_id", file_name_from_url(F.col("url")).alias("file_name"), "period")
           .join(bindings, "file_id", "left")
           .join(per_file_data, "file_id", "left")
           .withColumn("lines", F.coalesce("data_lines", F.lit(0))
                       + F.when(F.col("header").isNotNull(), 1).otherwise(0))
           .withColumn("blank_lines", F.coalesce("blank_data_lines", F.lit(0))
                       + F.when(F.col("header") == "", 1).otherwise(0)))
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id", "file_name", "period",
        F.col("lines").cast("long").alias("lines"),
        F.col("blank_lines").cast("long").alias("blank_lines"),
        F.coalesce("good_rows", zero).alias("good_rows"),
        F.coalesce("bad_rows", zero).alias("bad_rows"),
        header_form(F.col("header")).alias("header_form"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        F.coalesce("stray_rows", zero).alias("stray_rows"),
    )


def run_validate_ride_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: line counts, parse outcome, header form and stray rides."""
    t = Tables(spark, data_dir)
    return validate_ride_files(t.ride_files, t.trip_lines)


def detect_header_drift(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed file and header position, with the raw column the
    name binds to (null for names no column accepts)."""
    alias_pairs = [(name, col) for col, names in RIDE_HEADER_ALIASES.items() for name in names]
    lookup = F.create_map(*[F.lit(x) for pair in alias_pairs for x in pair])
    headers = (lines.where(F.col("line_no") == 0)
                    .select("file_id", F.col("line").alias("header"))
                    .dropDuplicates(["file_id"])
                    .join(manifest.select("file_id"), "file_id", "left_semi"))
    exploded = headers.select(
        "file_id", F.posexplode(csv_fields(strip_bom(F.col("header")))).alias("pos", "source_name"))
    return exploded.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "source_name",
        F.try_element_at(lookup, F.col("source_name")).alias("target"),
    )


def run_detect_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of each listed file by position, with the raw column each binds to."""
    t = Tables(spark, data_dir)
    return detect_header_drift(t.ride_files, t.trip_lines)


# --------------------------------------------------------------------------- month reload

def latest_period(manifest: DataFrame):
    """The latest nominal month of the manifest, as a lazy scalar subquery."""
    return manifest.select(F.max("period")).scalar()


def reload_ride_months(current: DataFrame, manifest: DataFrame, lines: DataFrame,
                       months: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Reload months ``months`` (default: the manifest's latest period).

    ``current`` is the raw dataset (ride columns, ``year``, ``month``).  Files
    whose period is reloaded are parsed; rows starting in a reloaded month
    replace that month, while parsed rows starting elsewhere (or with no
    start) are quarantined so a stray ride neither erases nor enters another
    month.  Returns (resulting dataset, quarantine).
    """
    in_reload = (F.col("period").isin(*months) if months else F.col("period") == latest_period(manifest))
    chosen = manifest.where(in_reload)
    parsed = parse_ride_lines(chosen, lines)
    start_month = month_label(F.col("Trip_starttime"))
    inside = start_month.isin(*months) if months else start_month == latest_period(manifest)
    good = parsed.where(F.col("reason").isNull())
    loaded = good.where(inside).select(*RAW_RIDE_DATASET_COLUMNS)
    strays = (good.where(~F.coalesce(inside, F.lit(False)))
                  .select("file_id", "line_no", F.lit("outside_reload").alias("reason"), "line"))
    kept = current.where(~F.coalesce(inside, F.lit(False))).select(*RAW_RIDE_DATASET_COLUMNS)
    return kept.unionByName(loaded), bad_lines(parsed).unionByName(strays)


def reload_ride_months_job(spark: SparkSession, raw_root: str, manifest: DataFrame, lines: DataFrame,
                           months: list[str], quarantine_root: str) -> DataFrame:
    """Replace the partitions of ``months`` in the raw dataset at ``raw_root``
    with the rows parsed from those months' files; other partitions stay.

    A month whose files hold no ride of it any more ends up empty.  Quarantine
    keeps the lines of files that are not reloaded.
    """
    pin_utc(spark)
    chosen = manifest.where(F.col("period").isin(*months))
    require_listed_files(chosen, lines)
    nothing = spark.read.parquet(raw_root).select(*RAW_RIDE_DATASET_COLUMNS).limit(0)
    loaded, bad = reload_ride_months(nothing, chosen, lines, months)
    write_ride_months(loaded, raw_root)
    filled = {(r["year"], r["month"]) for r in loaded.select("year", "month").distinct().collect()}
    for year, month in {(int(m[:4]), int(m[5:7])) for m in months} - filled:
        clear_partition(nothing, raw_root, year=year, month=month)
    write_quarantine(bad, chosen.select("file_id"), quarantine_root)
    return read_raw_rides(spark, raw_root)


def run_reload_ride_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ride dataset, written to a fresh run folder, after reloading the latest period from its files."""
    t = Tables(spark, data_dir)
    run = fresh_run_dir(spark, "reload")
    write_ride_months(t.trips.select(*RIDE_COLUMNS, F.year("Trip_starttime").alias("year"),
                                     F.month("Trip_starttime").alias("month")), f"{run}/raw/rides")
    latest = t.ride_files.agg(F.max("period")).first()[0]
    return reload_ride_months_job(spark, f"{run}/raw/rides", t.ride_files, t.trip_lines,
                                  [latest] if latest else [], f"{run}/quarantine/rides")


# --------------------------------------------------------------------------- station snapshot

def ingest_station_file(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the station snapshot; returns (raw stations, rejected lines)."""
    parsed = parse_station_lines(lines)
    return accepted_stations(parsed), rejected_station_lines(parsed)


def ingest_station_file_job(spark: SparkSession, lines: DataFrame, raw_root: str, quarantine_root: str) -> DataFrame:
    """Replace the whole raw station dataset with the accepted lines."""
    stations, rejected = ingest_station_file(lines)
    write_snapshot(stations, raw_root)
    rejected.write.mode("overwrite").parquet(quarantine_root)
    return spark.read.parquet(raw_root)


def run_ingest_station_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw stations and rejected lines of the older CSV snapshot under a fresh run folder, return the stations."""
    run = fresh_run_dir(spark, "stations")
    return ingest_station_file_job(spark, Tables(spark, data_dir).station_lines, f"{run}/raw/stations",
                                   f"{run}/quarantine/stations")
