"""Station snapshots: differences and a versioned history (type-2 dimension)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.schemas import STATION_COLUMNS

COMPARED_COLUMNS = ["name", "obcn", "location", "latitude", "longitude", "status"]


def _same_row(left: str, right: str, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids whose set of distinct rows differs between two snapshots.

    ``change`` is added / removed / changed; for a changed id with exactly one
    distinct row on each side, ``changed_columns`` lists the differing columns
    in table order."""
    o = old.select(*STATION_COLUMNS).distinct()
    n = new.select(*STATION_COLUMNS).distinct()
    o_count = o.groupBy("id").agg(F.count("*").alias("n_old"))
    n_count = n.groupBy("id").agg(F.count("*").alias("n_new"))
    matched = (o.alias("o").join(n.alias("n"), _same_row("o", "n", STATION_COLUMNS))
                .groupBy(F.col("o.id").alias("id")).agg(F.count("*").alias("n_same")))
    per_id = (o_count.join(n_count, "id", "full_outer").join(matched, "id", "left")
                     .select("id", F.coalesce("n_old", F.lit(0)).alias("n_old"),
                             F.coalesce("n_new", F.lit(0)).alias("n_new"),
                             F.coalesce("n_same", F.lit(0)).alias("n_same")))
    change = (F.when(F.col("n_old") == 0, "added")
               .when(F.col("n_new") == 0, "removed")
               .when((F.col("n_same") != F.col("n_old")) | (F.col("n_same") != F.col("n_new")), "changed"))
    flagged = per_id.withColumn("change", change).where(F.col("change").isNotNull())
    # Column differences only for ids with one distinct row per side, so the
    # join pairs at most one row with one row.
    o1 = o.join(o_count.where(F.col("n_old") == 1), "id", "left_semi")
    n1 = n.join(n_count.where(F.col("n_new") == 1), "id", "left_semi")
    single = (o1.alias("o").join(n1.alias("n"), F.col("o.id") == F.col("n.id"))
               .select(F.col("o.id").alias("id"),
                       F.filter(F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c))
                                          for c in COMPARED_COLUMNS]),
                                lambda x: x.isNotNull()).alias("_cols")))
    out = flagged.join(single, "id", "left")
    one_each = (F.col("change") == "changed") & (F.col("n_old") == 1) & (F.col("n_new") == 1)
    return out.select("id", "change",
                      F.when(one_each, F.col("_cols")).cast("array<string>").alias("changed_columns"))


def merge_history(history: DataFrame | None, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Merge one dated snapshot into a station history.

    A version is a distinct full row (null equal to null).  Current versions
    absent from the snapshot are closed at ``as_of``; snapshot versions with no
    current row open at ``as_of``; closed rows are kept unchanged."""
    day = F.lit(as_of).cast("date")
    versions = snapshot.select(*STATION_COLUMNS).distinct()
    if history is None:
        return versions.select(*STATION_COLUMNS, day.alias("valid_from"),
                               F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    still = current.alias("h").join(versions.alias("s"), _same_row("h", "s", STATION_COLUMNS), "left_semi")
    gone = (current.alias("h").join(versions.alias("s"), _same_row("h", "s", STATION_COLUMNS), "left_anti")
                   .select(*STATION_COLUMNS, "valid_from", day.alias("valid_to"), F.lit(False).alias("is_current")))
    fresh = (versions.alias("s").join(current.alias("h"), _same_row("s", "h", STATION_COLUMNS), "left_anti")
                     .select(*STATION_COLUMNS, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                             F.lit(True).alias("is_current")))
    cols = STATION_COLUMNS + ["valid_from", "valid_to", "is_current"]
    return (closed.select(*cols).unionByName(still.select(*cols))
                  .unionByName(gone.select(*cols)).unionByName(fresh.select(*cols)))


def validity_by_id(snapshots: list[tuple[DataFrame, dt.date]]) -> DataFrame:
    """The distinct rows of dated station snapshots with the days on which they hold for their id.

    A day's rows are those of the latest snapshot that lists the id and is dated on or
    before it; days before the first such snapshot take that one's rows.  ``first_day``
    and ``end_day`` (exclusive) count days since 1970-01-01 and are never null.
    """
    dated = reduce(DataFrame.unionByName, [
        snapshot.select(*STATION_COLUMNS).distinct().withColumn("day", F.unix_date(F.lit(as_of))) for snapshot, as_of in snapshots])
    listings = Window.partitionBy("id")
    later = listings.orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    return (dated.withColumn("end_day", F.coalesce(F.min("day").over(later), F.lit(2 ** 31 - 1)))
                 .withColumn("first_day", F.when(F.col("day") > F.min("day").over(listings), F.col("day")).otherwise(-2 ** 31))
                 .drop("day"))
