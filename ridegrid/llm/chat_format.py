"""Conversations rendered as training text, with each turn's span found from outside.

A template is a black box: a function from a list of turns to a string.  Rendering
one turn more each time and comparing consecutive outputs shows where that turn
stands, without knowing the template's markers.  If an output does not start with
the one before it, the template rewrites history, and its spans would be wrong:
such conversations are flagged instead of being trained on.

Turns stream through a task sorted by conversation.  The default template renders
each turn by itself, so memory holds a bounded stretch of one conversation, however
long it is.  Any other template is given all earlier turns: the task then holds the
whole conversation, and its time grows with the square of the number of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

# Turns of one part; longer conversations go on in the next.
STRETCH = 64
TRAINED_ROLE = "assistant"
START, END, ESCAPE = "<|im_start|>", "<|im_end|>", "<|im_escape|>"
CONTROL = re.compile(r"<\|im_(start|end|escape)\|>")
ESCAPED = re.compile(r"<\|im_escape\|>(start|end|escape);")
SCHEMA = ("conv_id long, part int, formatted string, spans array<struct<role:string,start:int,end:int,text_start:int,"
          "text_end:int>>, rewrites_history boolean")


def escape(text: str) -> str:
    """Replace control strings by ones that no longer mark a turn; :func:`unescape` restores them."""
    return CONTROL.sub(lambda m: f"{ESCAPE}{m[1]};", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: f"<|im_{m[1]}|>", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, role and text on lines of their own."""
    return "".join(f"{START}{escape(role)}\n{escape(text)}{END}\n" for role, text in turns)


def read_role(heading: str) -> str:
    """The role that the default template wrote before a turn's text."""
    return unescape(heading.removeprefix(START).removesuffix("\n"))


@dataclass
class Rendered:
    text: str = ""
    # One span per turn: role, start and end of all that the turn added, start and end of its text.
    spans: list[tuple[str, int, int, int, int]] = field(default_factory=list)
    rewrites_history: bool = False


def render_by_prefixes(turns: list[Turn], template: Template) -> Rendered:
    """Render successive prefixes of ``turns`` and locate each turn by what it adds.

    Rendering the turn again with another text, one character that the real one
    does not start with, shows where its text begins and how much follows it.
    """
    found = Rendered()
    for n, (role, text) in enumerate(turns, 1):
        start = len(found.text)
        longer = template(turns[:n])
        if not longer.startswith(found.text):
            return Rendered(template(turns), [], True)
        probe = "x" if text[:1] != "x" else "y"
        other = template([*turns[:n - 1], (role, probe)])
        begin = next((i for i in range(start, min(len(longer), len(other))) if longer[i] != other[i]),
                     min(len(longer), len(other)))
        behind = len(other) - begin - 1
        found.spans.append((role, start, len(longer), begin, max(begin, len(longer) - behind)))
        found.text = longer
    return found


def in_parts(found: Rendered) -> Iterator[Rendered]:
    """Cut a rendered conversation into parts of 64 turns; one without spans stays whole."""
    if not found.spans:
        yield found
    for at in range(0, len(found.spans), STRETCH):
        spans = found.spans[at:at + STRETCH]
        start, end = spans[0][1], spans[-1][2]
        yield Rendered(found.text[start:end], [(role, *(place - start for place in places)) for role, *places in spans])


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) with ``template``.

    Turns are ordered by ``turn``, then role and text; null turns come first, and
    a null role or text is empty.  Conversations of more than 64 turns go on in
    further parts, which joined are the template's output for the whole conversation.
    One whose history is rewritten has a single part.

    Returns ``conv_id``, ``part`` from 0, ``formatted``, ``spans`` (each turn's
    ``role``, ``start`` and ``end`` in ``formatted``, and of its text
    ``text_start`` and ``text_end``), and ``rewrites_history``, with which
    ``spans`` is empty.  Rows without ``conv_id`` form one conversation.
    Repeated rows are turns of their own; other columns are ignored.
    """

    # Turns that are rendered by themselves need no earlier ones.
    by_turn = template is marked_turns

    def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Turn]]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))
            yield from ((conv_id, (role, text)) for conv_id, role, text in zip(*columns))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(turns_of(batches), key=lambda row: row[0]):
            turns = (turn for _, turn in rows)
            if by_turn:
                stretches = iter(lambda: list(islice(turns, STRETCH)), [])
                rendered = (render_by_prefixes(stretch, template) for stretch in stretches)
            else:
                rendered = in_parts(render_by_prefixes(list(turns), template))
            for part, found in enumerate(rendered):
                spans = [dict(zip(("role", "start", "end", "text_start", "text_end"), span)) for span in found.spans]
                yield conv_id, part, found.text, spans, found.rewrites_history

    span = pa.struct([("role", pa.string()), *[(n, pa.int32()) for n in ("start", "end", "text_start", "text_end")]])
    types = [pa.int64(), pa.int32(), pa.string(), pa.list_(span), pa.bool_()]
    names = ["conv_id", "part", "formatted", "spans", "rewrites_history"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in parts(batches):
            waiting.append(part)
            size += len(part[2])
            if size > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names)
                waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names)

    empty = F.lit("")
    given = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"),
                                 F.coalesce("text", empty).alias("text"))
    return (given.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                 .select("conv_id", "role", "text").mapInArrow(rows, SCHEMA))


def summarise_formatted(formatted: DataFrame, role: str = TRAINED_ROLE) -> DataFrame:
    """Read each conversation, formatted by the default template, back as a check on the round trip.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (of role,
    line feed, text, line feed per turn), ``loss_chars`` and ``loss_sha256`` (of the
    unescaped texts of ``role``, which the loss covers), ``formatted_chars`` and
    ``rewrites_history``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for batch in batches for r in batch.to_pylist())
        found = []
        for conv_id, parts in groupby(records, key=lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = 0
            rewrites = False
            for part in parts:
                chars += len(part["formatted"])
                rewrites |= part["rewrites_history"]
                for s in part["spans"]:
                    own = read_role(part["formatted"][s["start"]:s["text_start"]])
                    text = unescape(part["formatted"][s["text_start"]:s["text_end"]])
                    n += 1
                    turns.update(f"{own}\n{text}\n".encode("utf-8", "surrogatepass"))
                    if own == role:
                        loss_chars += len(text)
                        loss.update(text.encode("utf-8", "surrogatepass"))
            found.append((conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, rewrites))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewrites_history"]
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, rewrites_history boolean")
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
                     .select("conv_id", "formatted", "spans", "rewrites_history").mapInArrow(rows, schema))
