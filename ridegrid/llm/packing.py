"""Packing tokenised documents into fixed windows without reordering them.

Each input partition is one stream of documents in their order.  A dynamic
programme chooses where windows end: at a document's end for free, at a
sentence's end for a small penalty, and inside a sentence only for a larger one.
Padding costs its number of tokens.  With ``best[i]`` the least cost of a stream
cut at position ``at[i]``, a window from cut i to cut j costs
``length - (at[j] - at[i])``, so the best start is the smallest
``best[i] + at[i]`` within reach of j: a monotone queue gives it in constant time.

Nothing is shuffled: a window never crosses partitions, so a partition ends with
at most one window that is not nearly full.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import chunked_bpe
from ridegrid.llm.arrow_batches import in_small_batches

WINDOW = 2048
END = np.uint32(1)
# Costs of cutting a document, in tokens of padding.
SENTENCE_CUT, HARD_CUT = 8, 32
# Inside a sentence a cut may fall at every so many tokens.
HARD_STEP = 64
# Windows solved together; the last few stay open until more text has come.
SOLVED_TOGETHER, LEFT_OPEN = 256, 4

# Bits above every token id.
ENDED_BEFORE, ENDS_AFTER = np.uint32(1 << 31), np.uint32(1 << 30)
SENTENCE_END = re.compile(r"[.!?…。！？][\"')\]»”]*$").search
LINE_START = re.compile(r"\s*\n").match
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, padding long")


@dataclass
class Document:
    doc_id: int | None
    ids: np.ndarray
    cuts: np.ndarray  # positions after a sentence, ascending
    done: int = 0  # ids already packed


def choose_cuts(at: np.ndarray, penalty: np.ndarray, window: int) -> list[int]:
    """Indices of the cheapest cuts of a stream; ``at`` ascends from 0 in steps of at most ``window``.

    ``penalty[i]`` is the cost of cutting at ``at[i]``.  The last position is always a cut.
    """
    places, costs = at.tolist(), penalty.tolist()
    before = [0] * len(places)
    queue = deque([(0, 0, 0)])  # (best + place, place, index), the first part ascending
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - window:
            queue.popleft()
        key, _, before[j] = queue[0]
        key += window + costs[j]  # = best[j] + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(j)
        j = before[j]
    return cuts[::-1]


def candidates(docs: list[Document], step: int = HARD_STEP) -> tuple[np.ndarray, np.ndarray]:
    """Cut positions in the joined stream of the documents' open ids, with their penalties.

    Only the first document may be packed in part.
    """
    ends = np.cumsum([len(d.ids) - d.done for d in docs])
    starts = ends - [len(d.ids) for d in docs]
    soft = np.concatenate([d.cuts + start for d, start in zip(docs, starts.tolist())])
    soft = soft[soft > 0]
    at = np.concatenate([[0], ends, soft])
    cost = np.concatenate([np.zeros(len(ends) + 1, np.int64), np.full(len(soft), SENTENCE_CUT)])
    order = np.argsort(at)
    at, cost = at[order], cost[order]
    # A grid fills the gaps that are longer than a step.
    gaps = np.flatnonzero(np.diff(at) > step)
    if len(gaps):
        hard = np.concatenate([np.arange(a + step, b, step) for a, b in zip(at[gaps].tolist(), at[gaps + 1].tolist())])
        places = np.searchsorted(at, hard)
        at, cost = np.insert(at, places, hard), np.insert(cost, places, HARD_CUT)
    return at, cost


class Packer:
    """Packs one partition's stream of documents, a bounded stretch at a time."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open: list[Document] = []
        self.waiting = 0

    def add(self, doc: Document) -> Iterator[tuple]:
        self.open.append(doc)
        self.waiting += len(doc.ids)
        if self.waiting >= SOLVED_TOGETHER * self.window:
            yield from self.flush(LEFT_OPEN)

    def flush(self, leave: int = 0) -> Iterator[tuple]:
        """Yield the pieces of all windows but the last ``leave``."""
        if not self.open:
            return
        at, cost = candidates(self.open, min(HARD_STEP, self.window))
        ends = at[choose_cuts(at, cost, self.window)].tolist()
        start, docs = 0, iter(self.open)
        doc = next(docs)
        for end in ends[:len(ends) - leave]:
            used = end - start
            padding = 0 if used & (used - 1) == 0 else self.window - used
            offset = 0
            while offset < used:
                if doc.done == len(doc.ids):
                    doc = next(docs)
                n = min(len(doc.ids) - doc.done, used - offset)
                yield (doc.doc_id, doc.done, n, doc.ids[doc.done:doc.done + n].tobytes(), len(doc.ids),
                       self.sequence, offset, padding)
                doc.done += n
                offset += n
            self.sequence += 1
            start = end
        self.open = [d for d in self.open if d.done < len(d.ids)]
        self.waiting = sum(len(d.ids) - d.done for d in self.open)


def chunk_ids(chunk: str, ids: list[int]) -> bytes:
    """The chunk's ids, with a mark where a sentence ends before its first or after its last."""
    marked = np.array(ids, "<u4")
    if len(ids):
        marked[0] |= ENDED_BEFORE * (LINE_START(chunk) is not None)
        marked[-1] |= ENDS_AFTER * (SENTENCE_END(chunk) is not None)
    return marked.tobytes()


def document(doc_id: int | None, marked: np.ndarray) -> Document:
    """A text's ids with the end id behind them, and the places between its sentences."""
    marked = np.append(marked, END)
    cuts = np.flatnonzero((marked[:-1] & ENDS_AFTER) | (marked[1:] & ENDED_BEFORE)) + 1
    return Document(doc_id, marked & (ENDS_AFTER - 1), cuts)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Pack all texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` ids.

    A document is its text's ids followed by id 1; a null or empty text is that
    id alone.  Returns one row per piece of a document: ``doc_id``, ``start``
    (ids of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens`` (ids of the whole document), ``sequence_id``,
    ``offset`` in the sequence, and the sequence's ``padding``, which is none
    where its length is a power of two.

    Rows keep the order in which their input partition is read.  Every row is
    packed, rows with null or repeated ids too; other columns are ignored.
    """
    tokenizer_json = chunked_bpe.read_tokenizer(tokenizer_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                            ("offset", pa.int64()), ("padding", pa.int64())])

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)

        encoder = chunked_bpe.encoder(tokenizer_json, chunk_ids)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(batch.column("text"))):
                if pieces := list(packer.add(document(doc_id, ids))):
                    yield batch_of(pieces)
        if pieces := list(packer.flush()):
            yield batch_of(pieces)

    given = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return given.mapInArrow(rows, SCHEMA)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 ids; each piece's ids are given by their checksum."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padding")
