"""SentencePiece ids of whole texts and back, each distinct marked word segmented once.

The model writes a marker for every blank and puts one before the text.  None of its
pieces holds a marker behind another character, so no piece spans the start of a run
of blanks: a text's ids are those of its marked words (a run of blanks and what follows
it), one after another.  A worker keeps a table of the marked words it has met, asks the
library for new ones only, and joins the ids back by their places in the texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.arrow_batches import in_small_batches

MARK = "▁"
BLANK = ord(" ")
# Marked words remembered per worker; beyond it the table starts afresh.
REMEMBERED = 800_000
# Longer words are rare and heavy, so they are segmented again instead of kept.
LONGEST_KEPT = 64
# Bytes of texts that are handled together; their ids take several times that memory.
TOGETHER = 1_000_000


def slices(sizes: np.ndarray, limit: int = TOGETHER) -> Iterator[slice]:
    """Runs of rows that hold about ``limit`` bytes together; a longer row is alone or last in its run."""
    groups = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
    return (slice(a, b) for a, b in zip(starts, [*starts[1:], len(sizes)]))


class PieceCodec:
    """Encodes and decodes texts as the library does, with an end id and no other added id."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._library = library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        if any(MARK in piece.lstrip(MARK) for piece in pieces) or library.decode(library.encode("  a  b ")) != "  a  b ":
            raise ValueError("the model joins words across blanks or drops blanks")
        self._known: dict[str, bytes] = {" ": np.array([library.piece_to_id(MARK)], "<i4").tobytes()}

        # What each id stands for behind other text, then at a text's start, where the marker put before it goes.
        bytes_ = {i: bytes([int(pieces[i][3:-1], 16)]) for i in range(size) if library.is_byte(i)}
        anchor = library.encode("a")
        inner = [bytes_.get(i) or library.decode([*anchor, i])[1:].encode() for i in range(size)]
        first = [bytes_.get(i) or library.decode([i]).encode() for i in range(size)]
        self._surfaces = pa.array(inner + first, pa.large_binary())
        self._silent = np.array([library.is_control(i) for i in range(size)])

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Lists of ids, in runs of texts; a null text counts as empty and has the end id only."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
        for run in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False)):
            yield self._encode_run(texts[run])

    def _encode_run(self, texts: pa.Array) -> pa.Array:
        nothing, between = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        marked = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(nothing, texts, between))
        _, offsets, data = marked.buffers()
        ends = np.frombuffer(offsets, np.int64)[marked.offset:marked.offset + len(marked) + 1]
        chars = np.frombuffer(data, np.uint8)[:ends[-1]] if data else np.empty(0, np.uint8)
        # A word starts at a blank that follows none, and where a text starts.
        blank = chars == BLANK
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[ends[:-1][np.diff(ends) > 0]] = True
        at = np.append(np.flatnonzero(starts), len(chars))
        words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(chars)).dictionary_encode()
        ids = pa.array(self._segment(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)

        id_ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1] // 4 if len(ids) else np.zeros(1, np.int64)
        text_ends = id_ends[np.searchsorted(at, ends)]
        joined = np.frombuffer(ids.buffers()[2], "<i4")[:id_ends[-1]] if id_ends[-1] else np.empty(0, "<i4")
        closed = np.insert(joined, text_ends[1:], self._library.eos_id()).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(text_ends + np.arange(len(text_ends)), pa.int32()), pa.array(closed))

    def _segment(self, words: list[str]) -> list[bytes]:
        """The ids of distinct marked words, from the table where it has them."""
        if len(self._known) > REMEMBERED:
            self._known = {" ": self._known[" "]}
        known = self._known
        values = list(map(known.get, words))
        new = [i for i, value in enumerate(values) if value is None]
        # The library puts the first marker back itself.
        for i, ids in zip(new, self._library.encode([words[i][1:] for i in new], num_threads=1)):
            values[i] = np.array(ids, "<i4").tobytes()
            if len(words[i]) <= LONGEST_KEPT:
                known[words[i]] = values[i]
        return values

    def decode(self, ids: pa.Array) -> Iterator[pa.Array]:
        """The texts of lists of ids, in runs; a null list gives an empty text."""
        for run in slices(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False) * 4):
            yield self._decode_run(ids[run])

    def _decode_run(self, ids: pa.Array) -> pa.Array:
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        audible = np.append(np.flatnonzero(~self._silent[flat]), len(flat))
        first = audible[np.searchsorted(audible, ends[:-1])]
        first = first[first < ends[1:]]
        rows = flat.astype(np.int64)
        rows[first] += len(self._silent)
        parts = self._surfaces.take(pa.array(rows))
        part_ends = np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
        text_ends = np.ascontiguousarray(part_ends[ends])
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(text_ends), parts.buffers()[2] or pa.py_buffer(b""))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # byte pieces that form no character: only lists that no text gave
            texts = pa.array([self._library.decode(x or []) for x in ids.to_pylist()], pa.large_string())
        return texts


_CODECS: dict[str, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """This process's codec for ``model``; workers serve many tasks and keep their table of words."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def read_model(path: str) -> bytes:
    """The model file's bytes, read once where the job is planned."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each row of ``docs`` (``doc_id``, ``text``), an end id last.

    Repeated rows are encoded each.  A null or empty text has the end id only.
    """
    model = read_model(model_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids in codec(model).encode(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(ids)), ids], ["doc_id", "ids"])
                done += len(ids)

    docs = in_small_batches(docs).select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for, for each row of ``encoded`` (``doc_id``, ``ids``).

    Added ids such as the end id stand for nothing; a null list gives an empty text.
    """
    model = read_model(model_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in codec(model).decode(batch.column("ids")):
                yield pa.RecordBatch.from_arrays([*batch.slice(done, len(texts)).columns, texts.cast(pa.string())],
                                                 ["doc_id", "ids", "text"])
                done += len(texts)

    encoded = in_small_batches(encoded).select("doc_id", "ids")
    return encoded.mapInArrow(rows, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def run_encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 32,000-piece model and decode it again; digests of ids and text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
