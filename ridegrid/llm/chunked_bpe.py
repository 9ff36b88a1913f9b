"""Encoding many texts with a public tokenizer, each distinct word once per task.

The tokenizers used here never join text across the start of a white-space run,
nor a letter or digit to a punctuation mark behind it.  So a text's tokens are the
tokens of its chunks, one after another, whichever of these places the text is cut
at.  Chunks repeat far more often than texts do: a task keeps those it has met and
encodes only new ones.  Arrow's kernels cut the texts, look up their chunks and put
the ids together, so Python handles new chunks only.

Python workers outlive their tasks, and what they hold is missing to the jobs after
them.  So known chunks are kept in Arrow arrays, at a fraction of a dictionary's size,
and memory that a batch of texts no longer needs goes back to the system.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space as the tokenizers' own patterns see it, besides blanks and line feeds.
OTHER_SPACE = r"\t\x0b-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# Texts with such white space, with runs of it, or with the cut mark itself.
UNUSUAL = rf"[\x00{OTHER_SPACE}]|[ \n][ \n]"
CUT = "\x00"
# Marks that no special token of these tokenizers holds.
BEFORE_PUNCTUATION = r"([\pL\pN])([.,;:!?)])"
SPACE = re.sub(r"\\x\{(\w+)\}", lambda m: chr(int(m[1], 16)), OTHER_SPACE) + r" \n"
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
# Chunks remembered per task; beyond it the memory starts afresh.
REMEMBERED = 800_000
# Longer chunks are rare and heavy, so they are encoded again instead of kept.
LONGEST_KEPT = 64
# Bytes of texts that are encoded together; their chunks take many times that memory.
TOGETHER = 2_000_000
# New chunks given to the tokenizer at once; its results take a hundred times their size.
ENCODED_AT_ONCE = 5_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, read once where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def version(tokenizer_json: str) -> str:
    """Digest that names this exact tokenizer."""
    return hashlib.sha256(tokenizer_json.encode()).hexdigest()


def plain_ids(chunk: str, ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit ids."""
    return np.array(ids, "<u4").tobytes()


class ChunkEncoder:
    """Encodes texts; ``value(chunk, ids)`` may add marks to a chunk's ids and gives their bytes."""

    def __init__(self, tokenizer_json: str, value: Callable[[str, list[int]], bytes] = plain_ids):
        # A task has one core; the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._value = value
        self._forget()

    def _forget(self) -> None:
        self._chunks, self._coded = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        groups = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // TOGETHER
        starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._together(texts.slice(start, end - start))
        pa.default_memory_pool().release_unused()

    def _together(self, texts: pa.Array) -> list[np.ndarray]:
        unusual = pc.match_substring_regex(texts, UNUSUAL)
        found: list[np.ndarray] = [np.empty(0, "<u4")] * len(texts)
        cut = texts.filter(pc.invert(unusual))
        for space in " ", "\n":
            cut = pc.replace_substring(cut, space, CUT + space)
        cut = pc.split_pattern(pc.replace_substring_regex(cut, BEFORE_PUNCTUATION, rf"\1{CUT}\2"), CUT)
        rest = pa.array([CHUNKS(t) for t in texts.filter(unusual).to_pylist()], cut.type)
        for chosen, chunks in ((pc.invert(unusual), cut), (unusual, rest)):
            for place, ids in zip(pc.indices_nonzero(chosen).to_pylist(), self._of_chunks(chunks)):
                found[place] = ids
        return found

    def _of_chunks(self, chunks: pa.ListArray) -> list[np.ndarray]:
        """Ids of texts that are given as lists of chunks."""
        coded = chunks.flatten().dictionary_encode()
        if not len(coded):
            return [np.empty(0, "<u4")] * len(chunks)
        values = self._values(coded.dictionary).take(coded.indices)
        _, offsets, data = values.buffers()
        ends = np.frombuffer(offsets, np.int64)[chunks.offsets.to_numpy()] // 4
        ids = np.frombuffer(data, "<u4") if data else np.empty(0, "<u4")
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _values(self, distinct: pa.Array) -> pa.Array:
        """The bytes of each of the ``distinct`` chunks."""
        if len(self._chunks) > REMEMBERED:
            self._forget()
        places = pc.fill_null(pc.index_in(distinct, value_set=self._chunks), -1).to_numpy()
        is_new = places < 0
        new = distinct.filter(pa.array(is_new))
        coded = pa.array(self._encoded(new.to_pylist()), pa.large_binary())
        # New chunks stand behind the known ones.
        places = np.where(is_new, len(self._chunks) + np.cumsum(is_new) - 1, places)
        values = pa.concat_arrays([self._coded, coded]).take(pa.array(places))
        kept = pc.less_equal(pc.utf8_length(new), LONGEST_KEPT)
        self._chunks = pa.concat_arrays([self._chunks, new.filter(kept)])
        self._coded = pa.concat_arrays([self._coded, coded.filter(kept)])
        return values

    def _encoded(self, chunks: list[str]) -> Iterator[bytes]:
        for start in range(0, len(chunks), ENCODED_AT_ONCE):
            some = chunks[start:start + ENCODED_AT_ONCE]
            for chunk, e in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                yield self._value(chunk, e.ids)


_ENCODERS: dict[tuple[str, str], ChunkEncoder] = {}


def encoder(tokenizer_json: str, value: Callable[[str, list[int]], bytes] = plain_ids) -> ChunkEncoder:
    """This process's encoder for the tokenizer and ``value``, a module's function.

    Python workers serve many tasks and keep what they have encoded.
    """
    key = (version(tokenizer_json), value.__module__ + value.__qualname__)
    if key not in _ENCODERS:
        _ENCODERS[key] = ChunkEncoder(tokenizer_json, value)
    return _ENCODERS[key]
