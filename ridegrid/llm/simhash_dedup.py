"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A document's fingerprint has one bit per majority vote of its word shingles'
hashes, so texts that differ in a few words get fingerprints that differ in a
few bits.  Two 64-bit fingerprints within ``max_bits`` of each other, cut into
``max_bits + 3`` blocks, agree on at least three whole blocks: joining on every
choice of three blocks finds every such pair, and Hamming distance verifies it.

Copies collapse onto their fingerprint first.  A crowded block key is dealt out
in bounded cells, and a cell answers with a spanning forest of its links, never
with all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.arrow_batches import in_small_batches
from ridegrid.operators.graph import connected_components
from ridegrid.session import shared_dir

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints of one block key compared in one piece; a larger key is split.
CELL = 1024
# Shingle hashes whose bits are counted at once; bounds memory for endless texts.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority SimHash of a text's word shingles, as an unsigned 64-bit integer.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    span = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - span + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        to = min(n, at + COUNTED_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:to].tolist(), ends[at + span - 1:to + span - 1].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fp)`` for every row of ``docs``.

    ``text_key`` is a digest of the text; ``fp`` holds the 64 bits as a signed long.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = np.array([fingerprint(t, shingle_words) for part in range(0, len(texts), 500)
                              for t in texts.slice(part, 500).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_key", "fp"])

    kept = in_small_batches(docs).select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string"))
    return kept.mapInArrow(rows, "doc_id long, text_key binary, fp long")


def text_key() -> Column:
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def block_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Signed 64-bit masks, each covering three of ``max_bits + 3`` blocks."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(fps: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links ``(fp, root)`` joining each set of fingerprints reachable by steps of ``max_bits`` bits."""
    left = np.unique(np.array(fps, np.int64)).view(np.uint64)
    links = []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                queue.extend(reached)
                links += [(int(r), int(root.view(np.int64))) for r in reached.view(np.int64)]
    return links


def near_links(distinct_fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``max_bits`` bits of each other."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(block_masks(max_bits))]))
    keyed = distinct_fps.select("fp", keys.alias("k")).select("fp", "k.block", "k.key")
    crowded = keyed.groupBy("block", "key").agg(F.count("*").alias("n")).where("n > 1")
    own, other = F.pmod(F.xxhash64("fp"), F.col("cells")), F.col("other")
    cells = (keyed.join(crowded, ["block", "key"])
                  .withColumn("cells", F.ceil(F.col("n") / CELL))
                  .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)))
                  .groupBy("block", "key", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
                  .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {link for fps in batch.column("fps").to_pylist() for link in spanning_links(fps, max_bits)}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return cells.mapInArrow(rows, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Assign every document to its group of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over
    fingerprints that differ in at most ``max_bits`` bits.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows without ``doc_id`` keep a null one; a group of only such rows has a
    null ``component_id``.  Repeated rows come back repeated.
    """
    return _rooted_groups(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _rooted_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``fp``, ``component_id`` and ``root``, which tells groups with equal ids apart."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits).checkpoint()).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").select("fp", "least", F.coalesce("component", "fp").alias("root"))
    named = (rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
                   .select("fp", "component_id", "root"))
    return prints.join(named, "fp")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps its smallest ``doc_id``.

    All columns stay.  Of repeated rows with the kept id one stays; texts of
    different groups stay even if they share an id.  Rows without an id cannot be
    named in a group and all stay.
    """
    least = _rooted_groups(docs, shingle_words, max_bits).where(F.col("doc_id") == F.col("component_id"))
    kept = least.groupBy("root", "doc_id").agg(F.min("text_key").alias("text_key")).select("doc_id", "text_key")
    rows = docs.select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))
    return (rows.join(kept, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
                .unionByName(docs.where(F.col("doc_id").isNull())))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in ``data_dir``."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
