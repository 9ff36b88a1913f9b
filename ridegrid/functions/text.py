"""Station labels, zones and route names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A station label is "(CODE) street names"; group 2 is the name after the code.
STATION_LABEL_PATTERN = r"^\((.*?)\)\s*(.*)$"

# Name given to every station whose label yields no name.
DEFAULT_STATION_NAME = "Juan Manuel / C.General Coronado"

ROUTE_SEPARATOR = " to "


def station_name(name: Column, fallback: str = DEFAULT_STATION_NAME) -> Column:
    """Name after the leading ``(code)``; labels without one, or with nothing
    after it, get ``fallback``.  A null label stays null."""
    extracted = F.regexp_extract(name, STATION_LABEL_PATTERN, 2)
    return F.when(extracted == "", F.lit(fallback)).otherwise(extracted)


def zone(location: Column) -> Column:
    """Zone key: white space trimmed at both ends, upper-cased; null stays null."""
    return F.upper(F.regexp_replace(location, r"^\s+|\s+$", ""))


def route_label(origin_code: Column, destination_code: Column) -> Column:
    """Directional route 'A to B'; null when either code is null."""
    return F.concat(origin_code, F.lit(ROUTE_SEPARATOR), destination_code)
