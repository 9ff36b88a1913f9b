"""Vectors compressed to one byte for each of their parts, the number of the nearest codebook entry.

Codebooks are refined by assigning all vectors and taking means.  A part's nearest entry is
searched with bitmasks: along each dimension, the entries are sorted, and each place in that
order carries the mask of all entries before it.  A radius that surely reaches the nearest
entry selects a range per dimension; the masks of the ranges, ANDed, leave few candidates.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.arrow_batches import in_small_batches
from ridegrid.operators.joins import size_checked_broadcast
from ridegrid.session import shared_dir

PARTS = 16
ENTRIES = 64  # one bit each in a mask
ROUNDS = 2
SCALE = 256
# Components beyond it are cut to it, so that a vector's squared error fits in a long.
LARGEST = 1 << 26


class EntrySearch:
    """Exact nearest entry among at most 64 integer entries, given as rows."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, self._order, axis=0)
        bits = np.uint64(1) << self._order.astype(np.uint64)
        self._before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _squared(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry, the lower on a tie, and the squared distance."""
        dimensions = range(points.shape[1])
        # The entry that follows the point along a dimension is often near; the best of these sets the radius.
        follows = [np.minimum(np.searchsorted(self._sorted[:, d], points[:, d]), len(self.entries) - 1) for d in dimensions]
        reach = np.min([self._squared(points, self._order[place, d]) for d, place in enumerate(follows)], axis=0)
        radius = np.sqrt(reach).astype(np.int64) + 1
        left = np.full(len(points), ~np.uint64(0))
        for d in dimensions:
            low = np.searchsorted(self._sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self._sorted[:, d], points[:, d] + radius, "right")
            left &= self._before[high, d] ^ self._before[low, d]

        best = np.zeros(len(points), np.int64)
        error = np.full(len(points), np.iinfo(np.int64).max)
        rows = np.arange(len(points))
        while len(rows):  # each turn takes the lowest candidate of every point that has one left
            lowest = left & (~left + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            squared = self._squared(points[rows], entry)
            nearer = squared < error[rows]
            best[rows[nearer]], error[rows[nearer]] = entry[nearer], squared[nearer]
            left ^= lowest
            rows, left = rows[left != 0], left[left != 0]
        return best, error


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with integer components ``floor(256 x)`` in ``vector``; null and non-finite ones are left out."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST))

    return vectors.where(F.col(column).isNotNull() & F.forall(column, finite)).withColumn("vector", F.transform(column, whole))


def matrix(column: pa.Array, parts: int) -> np.ndarray:
    """A batch's vectors as an array of rows, parts and dimensions within the part."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1)


def part_sums(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Sum and number of the vectors' components at each entry: ``part, entry, place, total, n``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(entries) for entries in codebooks]
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            points = matrix(batch.column(0), len(codebooks))
            for part, search in enumerate(searches):
                entry, _ = search.nearest(points[:, part])
                np.add.at(totals[part], entry, points[:, part])
                counts[part] += np.bincount(entry, minlength=len(search.entries))
        part, entry, place = np.indices(totals.shape, np.int32).reshape(3, -1)
        used = counts[part, entry] > 0
        yield pa.RecordBatch.from_pydict({"part": part[used], "entry": entry[used], "place": place[used],
                                          "total": totals.ravel()[used], "n": counts[part, entry][used]})

    sums = whole.select("vector").mapInArrow(rows, "part int, entry int, place int, total long, n long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of all vectors: parts, entries, dimensions within the part.

    They start as the parts of the vectors with the smallest ``vec_id``.  Each round
    replaces an entry by the mean, rounded down, of the parts nearest to it.  Only sums
    reach the driver, one number for each component of the codebooks.
    """
    first = whole.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else 0
    if length % parts or entries > ENTRIES:
        raise ValueError(f"vectors of {length} components don't fall into {parts} parts, or over {ENTRIES} entries are asked for")
    start = [r["vector"] for r in first if len(r["vector"]) == length]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, -1 if start else 0).swapaxes(0, 1).copy()
    for _ in range(rounds if start else 0):
        for r in part_sums(whole.where(F.size("vector") == length), codebooks).collect():
            codebooks[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    return codebooks


def encode_vectors(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the sum of squared distances."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(entries) for entries in codebooks]
        for batch in batches:
            points = matrix(batch.column("vector"), len(codebooks))
            found = [search.nearest(points[:, part]) for part, search in enumerate(searches)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(np.sum([error for _, error in found], axis=0))], ["vec_id", "label", "code", "error"])

    length = codebooks.shape[0] * codebooks.shape[2]
    kinds = dict(whole.dtypes)
    fitting = whole.where((F.size("vector") == length) & F.lit(codebooks.size > 0)).select("vec_id", "label", "vector")
    return fitting.mapInArrow(rows, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def decode_vectors(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``approximation``, the vector of entries that ``code`` names, to the rows of ``coded``."""
    books = F.from_json(F.lit(json.dumps(((codebooks + 0.5) / SCALE).tolist())), "array<array<array<double>>>")

    def entry(part: Column) -> Column:
        return books[part][F.conv(F.col("code").substr(2 * part + 1, F.lit(2)), 16, 10).cast("int")]

    return coded.withColumn("approximation", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(codebooks) - 1)), entry)))


def codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks on all ``vectors`` (``vec_id``, ``label``, ``column``) and encode each.

    Returns the rows of :func:`encode_vectors`, repeated ones included, and the codebooks.
    Left out are null vectors, ones with a null or non-finite component, and ones that are
    not as long as the vector of the smallest id.  Without any vector there is no row.
    """
    whole = whole_vectors(in_small_batches(vectors), column)
    codebooks = fit_codebooks(whole)
    return encode_vectors(whole, codebooks), codebooks


def run_compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to 16 bytes; its error, and the summed error of its label."""
    shared_dir(spark)
    coded, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    coded = coded.checkpoint()
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    side, _ = size_checked_broadcast(sums)
    return coded.join(side, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
