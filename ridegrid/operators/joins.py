"""Size-checked broadcast joins against the station snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def size_checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """Count a dimension-sized ``df`` and mark it for broadcast only when it
    holds at most ``max_rows`` rows; larger inputs fall back to a shuffle join
    (where adaptive execution splits skewed keys).  Returns the side and its
    row count, which callers use to bound derived tables."""
    n = df.limit(max_rows + 1).count()
    return (F.broadcast(df) if n <= max_rows else df), n


def broadcast_within(df: DataFrame, bound: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a proven upper ``bound`` on its rows is small enough."""
    return F.broadcast(df) if bound <= max_rows else df


def station_roles(rides: DataFrame, stations: DataFrame, columns: list[str],
                  max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """Inner-join rides to the station table twice: once as origin
    (``Origin_Id = id``) and once as destination (``Destination_Id = id``).

    Each station column ``c`` in ``columns`` appears as ``origin_c`` and
    ``destination_c``.  A null or unknown id drops the ride; an id listed twice
    multiplies it, as an equi-join does.  Returns the joined rides and the
    station row count.
    """
    side, n = size_checked_broadcast(stations.select("id", *columns), max_rows)
    origin = side.select(F.col("id").alias("_origin_key"),
                         *[F.col(c).alias(f"origin_{c}") for c in columns])
    destination = side.select(F.col("id").alias("_destination_key"),
                              *[F.col(c).alias(f"destination_{c}") for c in columns])
    joined = (rides
              .join(origin, F.col("Origin_Id") == F.col("_origin_key"), "inner")
              .join(destination, F.col("Destination_Id") == F.col("_destination_key"), "inner")
              .drop("_origin_key", "_destination_key"))
    return joined, n
