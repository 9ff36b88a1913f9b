"""Parse CSV text lines held in a table into typed columns, JVM-side.

Input is a DataFrame of physical lines ``(file_id, line_no, line)`` where line
0 of each file is its header.  Fields bind to columns by header *name*, so
files that order, add or misspell columns still load correctly.  A line that
breaks a rule is not dropped silently: it gets a ``reason`` so callers can
quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field behind its comma: a double-quoted value ("" escapes a quote) or any unquoted text.
# Each match takes its comma, so an empty first field is found like any other.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"(?=,|\z)|[^,]*)'

# Byte-order mark as written at the start of a header: raw U+FEFF, or its
# UTF-8 bytes read as Latin-1.
BOM_PATTERN = "^(\u00ef\u00bb\u00bf|\ufeff)"

# Text values that mean null.
NULL_TOKENS = ["", "NA", "NULL", "NaN"]

# Values are judged as written: \z is the very end, where $ would also accept a line end behind the value.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0)?\z"
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Accepted timestamp forms: seconds with an optional 1-6 digit fraction, or
# hour and minute with a one- or two-digit hour.
SECONDS_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
MINUTES_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"
SECONDS_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
MINUTES_PATTERN = "yyyy-MM-dd H:mm"


def csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of unquoted field values."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, BOM_PATTERN, "")


def has_bom(text: Column) -> Column:
    return text.rlike(BOM_PATTERN)


def null_token(value: Column) -> Column:
    """Null for the null tokens, the value unchanged otherwise."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def header_position(names: Column, aliases: list[str]) -> Column:
    """1-based position of the first of ``aliases`` found in ``names``; null if none."""
    found = [F.nullif(F.array_position(names, F.lit(a)).cast("int"), F.lit(0)) for a in aliases]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 1-based position, null-token mapped; null when absent."""
    return null_token(F.try_element_at(fields, position))


def parse_integer(value: Column, allow_point_zero: bool = True) -> Column:
    """Integer text (optionally ending '.0') to bigint; null if null or invalid."""
    pattern = INTEGER_PATTERN if allow_point_zero else PLAIN_INTEGER_PATTERN
    digits = F.regexp_replace(value, r"\.0\z", "")
    return F.when(value.rlike(pattern), digits.try_cast("bigint"))


def parse_decimal(value: Column) -> Column:
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))


def parse_timestamp(value: Column) -> Column:
    """Timestamp text in an accepted form, truncated to milliseconds."""
    parsed = (F.when(value.rlike(SECONDS_FORM), F.try_to_timestamp(value, F.lit(SECONDS_PATTERN)))
               .when(value.rlike(MINUTES_FORM), F.try_to_timestamp(value, F.lit(MINUTES_PATTERN))))
    return F.date_trunc("millisecond", parsed)


def valid_or_null(raw: Column, parsed: Column) -> Column:
    """True when the text is null or parsed successfully."""
    return raw.isNull() | parsed.isNotNull()


def all_of(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its header line (line 0) as written."""
    return (lines.where(F.col("line_no") == 0)
                 .select("file_id", F.col("line").alias("header"))
                 .dropDuplicates(["file_id"]))
