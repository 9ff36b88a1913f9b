"""Fill-in-the-middle rows: each text cut twice at line ends and its parts put in another order.

A run of texts is one array of bytes.  Where a part starts, a difference array holds the
change of the output shift; its running sum gives each byte's place in the output, and one
scatter writes them all.  The same places, found again from the marks in an output, gather
the text back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.llm.arrow_batches import in_small_batches
from ridegrid.llm.marked_words import slices

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Bytes whose places are held at once, whatever a text's length.
STEP = 1 << 21


def places(at: np.ndarray, shift: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The output place of each of ``size`` bytes, by steps; from ``at[i]`` on, bytes move by ``shift[i]``."""
    change = np.diff(shift, prepend=0)
    for start in range(0, size, STEP):
        end = min(start + STEP, size)
        a, b = np.searchsorted(at, [start, end])
        difference = np.zeros(end - start, np.int64)
        difference[0] = start + (shift[a - 1] if a else 0)
        difference[1:] = 1
        np.add.at(difference, at[a:b] - start, change[a:b])
        yield slice(start, end), np.cumsum(difference)


def part_shifts(sizes: np.ndarray, text_at: np.ndarray, output_at: np.ndarray, form: np.ndarray,
                marks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where prefix, middle and suffix start in the texts, and how far each moves in the outputs.

    ``sizes`` holds a row of the three parts' bytes for each text, ``marks`` the bytes of the marks.
    """
    prefix, middle, suffix = sizes.T
    at = text_at[:, None] + np.stack([np.zeros_like(prefix), prefix, prefix + middle], 1)
    p, s, m = marks
    last = output_at + p + s + m + prefix + suffix
    psm = np.stack([output_at + p, last, output_at + p + prefix + s], 1)
    spm = np.stack([output_at + s + suffix + p, last, output_at + s], 1)
    plain = (output_at - text_at)[:, None] + at
    target = np.select([form[:, None] == PREFIX_FIRST, form[:, None] == SUFFIX_FIRST], [psm, spm], plain)
    return at.ravel(), (target - at).ravel()


def string_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ends of each text, led by 0, and the bytes of all; ``texts`` are large strings without nulls."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    chars = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8)
    return ends - ends[0], chars


def strings(ends: np.ndarray, chars: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(np.ascontiguousarray(ends)), pa.py_buffer(chars))


def rearrange(texts: pa.Array, form: np.ndarray, first_draw: np.ndarray, second_draw: np.ndarray,
              marks: tuple[str, ...] = MARKS) -> dict[str, pa.Array]:
    """Cut and reorder a run of texts; the draws choose the cuts among the places between lines."""
    ends, chars = string_parts(texts)
    starts, stops = ends[:-1], ends[1:]
    feeds = np.flatnonzero(chars == ord("\n"))
    before, through = np.searchsorted(feeds, [starts, stops])
    closed = np.append(chars, np.uint8(10))[np.maximum(stops - 1, starts)] == ord("\n")
    lines = through - before + ((stops > starts) & ~closed)
    line_ends = np.append(feeds, 0) + 1

    def cut(line: np.ndarray) -> np.ndarray:
        inside = np.minimum(before + line - 1, len(feeds))
        return np.where(line == 0, starts, np.where(line > through - before, stops, line_ends[inside]))

    draws = np.stack([first_draw % (lines + 1), second_draw % (lines + 1)])
    low, high = cut(draws.min(0)), cut(draws.max(0))
    bounds = np.stack([starts, low, high], 1)
    sizes = np.diff(np.append(bounds.ravel(), ends[-1])).reshape(-1, 3)

    cut_up = form != PLAIN
    codes = [np.frombuffer(mark.encode(), np.uint8) for mark in marks]
    output_ends = np.concatenate([[0], np.cumsum(stops - starts + cut_up * sum(map(len, codes)))])
    output = np.empty(output_ends[-1], np.uint8)
    at, shift = part_shifts(sizes, starts, output_ends[:-1], form, [len(code) for code in codes])
    for step, target in places(at, shift, len(chars)):
        output[target] = chars[step]
    for code, part in zip(codes, (0, 2, 1)):  # a mark stands right before its part
        target = (at + shift).reshape(-1, 3)[cut_up, part]
        output[target[:, None] - len(code) + np.arange(len(code))] = code

    chars_of = pc.utf8_length(strings(np.append(bounds.ravel(), ends[-1]), chars)).to_numpy().reshape(-1, 3)
    return {"n_lines": pa.array(lines), "prefix_chars": pa.array(chars_of[:, 0], mask=~cut_up),
            "middle_chars": pa.array(chars_of[:, 1], mask=~cut_up), "output": strings(output_ends, output)}


def put_back(outputs: pa.Array, form: np.ndarray, marks: tuple[str, ...] = MARKS) -> pa.Array:
    """The texts of a run of outputs, from the outputs and their forms alone."""
    ends, chars = string_parts(outputs)
    sizes = np.diff(ends)
    p, s, m = lengths = [len(mark.encode()) for mark in marks]
    # A text that was cut holds no mark, so the first of each kind is the one that was put in.
    at_p, at_s, at_m = (pc.find_substring(outputs, mark).to_numpy() for mark in marks)
    psm, spm = form == PREFIX_FIRST, form == SUFFIX_FIRST
    prefix = np.select([psm, spm], [at_s - p, at_m - at_p - p], 0)
    suffix = np.select([psm, spm], [at_m - at_s - s, at_p - s], 0)
    text_sizes = sizes - (psm | spm) * sum(lengths)
    text_ends = np.concatenate([[0], np.cumsum(text_sizes)])
    parts = np.stack([prefix, text_sizes - prefix - suffix, suffix], 1)
    text = np.empty(text_ends[-1], np.uint8)
    for step, source in places(*part_shifts(parts, text_ends[:-1], ends[:-1], form, lengths), len(text)):
        text[step] = chars[source]
    return strings(text_ends, text)


def draw(doc_id: Column, seed: int, nth: int) -> Column:
    """The ``nth`` reproducible draw of a document, below 2^32."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   marks: tuple[str, ...] = MARKS) -> DataFrame:
    """Turn ``percent`` of the texts of ``docs`` (``doc_id``, ``text``) into fill-in-the-middle rows.

    Returns for each row ``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``
    (code points; null if plain) and ``output``.  A form is ``psm`` (marked prefix, suffix,
    middle), ``spm`` (marked suffix, prefix, middle) or ``plain``: the text itself, if it isn't
    chosen, is empty or null, or holds one of ``marks``.  Cuts and forms follow from seed and
    ``doc_id``, so rows that share an id share their draws.
    """
    if any(a.endswith(b[:k]) or (a != b and a in b) for a in marks for b in marks for k in range(1, len(b)) if k < len(a)):
        raise ValueError("marks must not overlap")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = (text == "") | (draw(F.col("doc_id"), seed, 2) % 100 >= percent)
    for mark in marks:
        plain = plain | text.contains(mark)
    spm = draw(F.col("doc_id"), seed, 3) % 100 < suffix_first_percent
    drawn = in_small_batches(docs).select(
        "doc_id", text.alias("text"), F.when(plain, PLAIN).when(spm, SUFFIX_FIRST).otherwise(PREFIX_FIRST).alias("form"),
        draw(F.col("doc_id"), seed, 0).alias("first"), draw(F.col("doc_id"), seed, 1).alias("second"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in slices(pc.binary_length(batch.column("text")).to_numpy()):
                part = batch.slice(run.start, run.stop - run.start)
                made = rearrange(part.column("text").cast(pa.large_string()), part.column("form").to_numpy(zero_copy_only=False),
                                 part.column("first").to_numpy(), part.column("second").to_numpy(), marks)
                made["output"] = made["output"].cast(pa.string())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "form": part.column("form"), **made})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(rows, f"doc_id {doc_id}, form string, n_lines long, prefix_chars long, middle_chars long, "
                                  "output string").select("doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output")


def restore_texts(rows_: DataFrame, marks: tuple[str, ...] = MARKS) -> DataFrame:
    """Add ``restored``, the exact text rebuilt from ``output`` and ``form``, to rows of :func:`fill_in_middle`."""
    names = [c for c in rows_.columns if c != "restored"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in slices(pc.binary_length(batch.column("output")).to_numpy()):
                part = batch.slice(run.start, run.stop - run.start)
                texts = put_back(part.column("output").cast(pa.large_string()), part.column("form").to_numpy(zero_copy_only=False), marks)
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())], [*names, "restored"])

    kept = in_small_batches(rows_).select(*names)
    return kept.mapInArrow(rows, T.StructType([*kept.schema.fields, T.StructField("restored", T.StringType())]))


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle row and back; digests of both texts."""
    restored = restore_texts(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return restored.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
