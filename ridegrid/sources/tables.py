"""Read the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.schemas import TRIP_MONTH
from ridegrid.session import pin_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one data folder, in a UTC session."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = pin_utc(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_raw_rides(spark: SparkSession, root: str) -> DataFrame:
    """The raw ride dataset read with its declared schema: a file missing a
    column reads it as null, and the ``year``/``month`` folders are not part
    of the result."""
    from ridegrid.schemas import RAW_RIDES, RIDE_COLUMNS
    return spark.read.schema(RAW_RIDES).parquet(root).select(*RIDE_COLUMNS)


def read_warehouse_table(spark: SparkSession, name: str, fmt: str = "parquet",
                         connector: dict[str, str] | None = None) -> DataFrame:
    """The table that :func:`ridegrid.sources.sinks.save_table` wrote with the same arguments."""
    if connector is None:
        table = spark.read.table(name)
    else:
        table = spark.read.format(fmt).options(**connector).load(name)
    return table.drop(TRIP_MONTH)
