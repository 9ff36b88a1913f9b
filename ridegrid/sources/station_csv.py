"""Station CSV snapshot: header binding and typed parsing of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.schemas import STATION_COLUMNS
from ridegrid.sources.csv_lines import (
    csv_fields, field_at, header_position, parse_decimal, parse_integer, strip_bom,
)

STRING_COLUMNS = ["name", "obcn", "location", "status"]
COORDINATE_COLUMNS = ["latitude", "longitude"]

REASON_FIELD_COUNT = "field_count"
REASON_BAD_ID = "bad_id"
REASON_BAD_COORDINATE = "bad_coordinate"


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Parse a station snapshot given as ``(line_no, line)`` rows.

    Line 0 is the header; fields bind by name in any order.  Returns
    ``line_no, line, reason`` and the typed station columns; ``reason`` is
    null for an accepted line.  The header's bindings (its field count and
    the position of each column) are one small row, read once and used as
    constants in the parsing expressions.
    """
    names = csv_fields(strip_bom(F.col("line")))
    header = (lines.where(F.col("line_no") == 0).agg(F.first("line").alias("line"))
                   .select(F.size(names).alias("n_fields"),
                           *[header_position(names, [c]).alias(f"pos_{c}") for c in STATION_COLUMNS])
                   .first())
    bound = header.asDict() if header is not None and header["n_fields"] is not None else {}

    def const(name: str):
        return F.lit(bound.get(name)).cast("int")

    data = lines.where((F.col("line_no") >= 1) & (F.col("line") != ""))
    # A generator keeps later filters from re-running the split per field.
    split = data.select("*", F.explode(F.array(csv_fields(F.col("line")))).alias("_fields"))
    staged = split.select(
        "line_no", "line", const("n_fields").alias("n_fields"), F.size("_fields").alias("_n"),
        *[field_at(F.col("_fields"), const(f"pos_{c}")).alias(f"_raw_{c}") for c in STATION_COLUMNS],
    )
    sid = parse_integer(F.col("_raw_id"), allow_point_zero=False)
    coords = {c: parse_decimal(F.col(f"_raw_{c}")) for c in COORDINATE_COLUMNS}
    coords_ok = ((F.col("_raw_latitude").isNull() | coords["latitude"].isNotNull())
                 & (F.col("_raw_longitude").isNull() | coords["longitude"].isNotNull()))
    reason = (F.when(F.col("n_fields").isNull() | (F.col("_n") != F.col("n_fields")), REASON_FIELD_COUNT)
               .when(sid.isNull(), REASON_BAD_ID)
               .when(~coords_ok, REASON_BAD_COORDINATE))
    typed = {"id": sid, **coords, **{c: F.col(f"_raw_{c}") for c in STRING_COLUMNS}}
    return staged.select("line_no", "line", reason.alias("reason"),
                         *[typed[c].alias(c) for c in STATION_COLUMNS])


def accepted_stations(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*STATION_COLUMNS)


def rejected_station_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "reason", "line")
