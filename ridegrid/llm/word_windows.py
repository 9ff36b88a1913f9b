"""Hashes of word windows inside a row, with built-in array functions only.

A window's hash combines the hashes of its halves, so windows of 2, 4 and 8 words
take one pass each, and any other length is put together from those.  Every step
is its own projection: Spark then computes it once, however often it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[ \t-\r]+"


def split_words(text: Column, separators: str = WORD_BREAK) -> Column:
    """The words of ``text`` between runs of ``separators``."""
    return F.array_remove(F.split(text, separators), "")


def _joined(left: Column, right: Column, shift: int) -> Column:
    """Hash each element of ``left`` with the element of ``right`` that stands ``shift`` further on."""
    return F.zip_with(left, F.slice(right, shift + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))


def with_gram_hashes(frame: DataFrame) -> DataFrame:
    """Add ``g2``, ``g4`` and ``g8`` to a frame whose ``g1`` holds its words' hashes.

    The arrays stay as long as ``g1``; windows that reach past the end hold no
    meaning, and :func:`gram` cuts them off.
    """
    for half in (1, 2, 4):
        column = F.col(f"g{half}")
        frame = frame.withColumn(f"g{2 * half}", _joined(column, column, half))
    return frame


def gram(length: int) -> Column:
    """Hashes of all windows of ``length`` words (1 to 15), in order; empty for shorter texts."""
    found, covered = None, 0
    for part in (8, 4, 2, 1):
        if length & part:
            column = F.col(f"g{part}")
            found = column if found is None else _joined(found, column, covered)
            covered += part
    return F.slice(found, 1, F.greatest(F.size("g1") - (length - 1), F.lit(0)))


def covered_words(windows: Column) -> Column:
    """Words inside the union of ``windows``: structs ``(start, length)`` sorted by start."""
    return F.aggregate(
        windows, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, w: F.struct(
            (done["words"] + F.greatest(w["start"] + w["length"] - F.greatest(done["end"], w["start"]), F.lit(0)))
            .alias("words"),
            F.greatest(done["end"], w["start"] + w["length"]).alias("end")),
        lambda done: done["words"]).cast("long")
