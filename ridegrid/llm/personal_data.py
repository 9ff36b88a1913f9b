"""Personal data in texts: exact rules, and a trained tagger for what they miss.

The rules find e-mail addresses, IP addresses, payment cards and telephone numbers in
their standard forms.  A character-level tagger, trained on rule matches and on
made-up variants inside the corpus's own text, adds other spellings, such as a
telephone number without its country code or "joe at example dot com".  It reads
overlapping windows wherever a digit, an @ or such words stand, since no kind does without
one; where two windows overlap, each
character takes its tag from the window that it stands deeper in.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.arrow_batches import in_small_batches
from ridegrid.llm.span_tagger import PAD, Tagger, character_classes
from ridegrid.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]  # kind, start, end

WINDOW, STRIDE = 96, 48
# Texts that training draws its contexts from, and the windows it makes of them.
CONTEXT_TEXTS, TRAINED_WINDOWS = 300, 3000

# Folder of the trained weights below the shared folder; to be renamed when what is trained changes.
TAGGER_FOLDER = "personal-data-tagger-1"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A digit before these would have belonged to the match: looking back saves a try at each digit of a long number.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]|\b(?i:at)\b\W{1,3}[\w-]+\W{1,3}(?i:dot)\b")
NOT_DIGIT = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def emails(text: str) -> Iterator[Span]:
    free = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            free = match.end()
            yield "email", start, free


def rule_spans(text: str) -> list[Span]:
    """Spans in standard form, by kind and then by start; of one kind they never overlap."""
    found = list(emails(text)) if "@" in text else []
    if TRIGGER.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if is_ip(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if is_card(m[0])]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a span that the tagger found can be of its kind at all."""
    digits = len(NOT_DIGIT.sub("", text))
    return {"email": lambda: re.fullmatch(r"(?i)\S+ ?@ ?\S+\.\S+|\S+\W+at\W+\S+\W+dot\W+\w+", text) is not None,
            "ip": lambda: text.count(".") == 3 and NOT_DIGIT.sub("", text) == text.replace(".", "") and is_ip(text),
            "card": lambda: is_card(text),
            "phone": lambda: 9 <= digits <= 15 and re.fullmatch(r"[+(0-9][0-9 ()./-]+[0-9]", text) is not None
            and re.search("[ ()/-]", text) is not None}[kind]()


# Tags: 0 outside, then begin and inside for each kind.
def tag_spans(length: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tag = 1 + 2 * KINDS.index(kind)
        tags[start:end] = tag + 1
        tags[start] = tag
    return tags


def read_tags(tags: np.ndarray) -> Iterator[Span]:
    """Spans of a tag sequence; an inside tag without a beginning starts a span too."""
    kinds = np.append((tags + 1) // 2, 0)
    begins = np.append(tags % 2 == 1, False)
    edges = np.flatnonzero(np.diff(kinds, prepend=0) | begins)
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        if kinds[start]:
            yield KINDS[kinds[start] - 1], start, end


def tagger_spans(texts: list[str], tagger: Tagger, batch: int = 512) -> list[list[Span]]:
    """Spans the tagger finds in each text, wherever a digit or an @ stands."""
    places, windows = [], []
    coded = [character_classes(text) if TRIGGER.search(text) else None for text in texts]
    for i, (text, chars) in enumerate(zip(texts, coded)):
        if chars is not None:
            first = {m.start() // STRIDE for m in TRIGGER.finditer(text)}
            for block in sorted(first | {b - 1 for b in first if b}):
                places.append((i, block * STRIDE))
                window = chars[block * STRIDE:block * STRIDE + WINDOW]
                windows.append(np.pad(window, (0, WINDOW - len(window)), constant_values=PAD))
    decoded = [tags for at in range(0, len(windows), batch) for tags in tagger.decode(np.stack(windows[at:at + batch]))]
    depth = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))
    found: list[list[Span]] = [[] for _ in texts]
    tags = deepest = None
    for n, (i, start) in enumerate(places):
        if tags is None:
            tags, deepest = np.zeros(len(texts[i]), np.int64), np.zeros(len(texts[i]), np.int64)
        own = slice(start, min(start + WINDOW, len(texts[i])))
        size = own.stop - own.start
        deeper = depth[:size] > deepest[own]
        tags[own] = np.where(deeper, decoded[n][:size], tags[own])
        deepest[own] = np.maximum(depth[:size], deepest[own])
        if n + 1 == len(places) or places[n + 1][0] != i:
            found[i] = list(read_tags(tags))
            tags = None
    return found


def all_spans(texts: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the rules' spans, and those with the tagger's additions, by kind and start."""
    for text, added in zip(texts, tagger_spans(texts, tagger)):
        base = rule_spans(text)
        more = []
        for kind, start, end in added:
            start += len(text[start:end]) - len(text[start:end].lstrip())
            end = start + len(text[start:end].rstrip(" .,;:!?-"))
            if text[start - 1:start] == "(" and text.find(")", start, end) >= 0 > text.find("(", start, end):
                start -= 1
            free = all(end <= a or b <= start for _, a, b in base)
            if free and start < end and plausible(kind, text[start:end]):
                more.append((kind, start, end))
        yield base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def made_up(kind: str | None, rnd: random.Random) -> str:
    """An invented value of ``kind`` in one of many spellings, or with None a harmless number."""
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rnd.randrange(3, 9)))
    if kind == "email":
        at, dot = rnd.choice([("@", "."), ("@", "."), (" @ ", "."), (" at ", " dot "), (" (at) ", " (dot) "), (" [at] ", " [dot] ")])
        ends = ["com", "org", "fr", "de"] + ["example.com"] * (dot == ".")
        return f"{word()}{rnd.choice(['', '.', '_'])}{rnd.choice([word(), digits(2)])}{at}{word()}{dot}{rnd.choice(ends)}"
    if kind == "ip":
        return ".".join(str(rnd.randrange(256)) for _ in range(4))
    if kind == "card":
        start = digits(15)
        number = next(start + last for last in "0123456789" if passes_luhn(start + last))
        return rnd.choice(["", "", " ", "-", ".", "/"]).join(number[i:i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        code = rnd.choice(["+1 ", f"+{digits(2)} ", "", "", "1-", "0"])
        return code + rnd.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                                  f"{digits(3)} {digits(3)} {digits(4)}", f"{digits(3)}/{digits(3)} {digits(4)}"])
    return rnd.choice([f"{digits(4)}-{digits(2)}-{digits(2)}", digits(rnd.randrange(1, 12)), f"{digits(1)}.{digits(1)}",
                       f"{digits(2)}:{digits(2)}", f"{digits(3)},{digits(2)}", "%030x" % rnd.getrandbits(120),
                       f"{digits(1)}.{digits(2)}.{digits(1)}", f"{digits(3)} {digits(3)}", f"@{word()}",
                       f"{digits(3)}-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"at {word()} dot"])


# What may stand right before and behind a value.
AROUND = [("", ""), ("", ""), ("", "."), ("- ", ","), (": ", ";"), ("Tel. ", "\n"), ("No: ", " -"), ("\n", ")"), ("= ", "!")]


def restyled(text: str, rnd: random.Random) -> str:
    """``text`` as other corpora may write: now and then in other letters or with more marks."""
    text = rnd.choice([str, str, str.lower, str.title, str.upper])(text)
    mark, share = rnd.choice([", ", ". ", ": ", " - ", " (", ") ", "\n"]), rnd.choice([0, 0, 0.2])
    return re.sub(" ", lambda blank: mark if rnd.random() < share else " ", text)


LIKE_A_VALUE = re.compile(r"[+(]?[0-9][0-9 ()./-]{7,}[0-9]|\S+ @ \S+|(?i:\S+\W+at\W+\S+\W+dot\W+\w+)")


def without_doubtful(text: str) -> str:
    """``text`` without what may be personal data but matches no rule, as it would teach the tagger to pass over it."""
    if not TRIGGER.search(text):
        return text
    ruled = rule_spans(text)

    def keep(match: re.Match) -> str:
        known = any(a < match.end() and match.start() < b for _, a, b in ruled)
        return match[0] if known or not any(plausible(kind, match[0]) for kind in KINDS) else ""

    return LIKE_A_VALUE.sub(keep, text)


def training_windows(contexts: list[str], count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows: half around the contexts' own digits, half with a made-up value set into them."""
    rnd = random.Random(seed)
    contexts = [c for c in map(without_doubtful, contexts) if c] or [" "]
    own = [(i, m.start()) for i, c in enumerate(contexts) for m in TRIGGER.finditer(c)]
    ruled: dict[int, np.ndarray] = {}
    chars, tags = np.full((count, WINDOW), PAD), np.zeros((count, WINDOW), np.int64)
    for n in range(count):
        if n % 2 and own:
            i, at = rnd.choice(own)
            text, start = contexts[i], max(0, at - rnd.randrange(WINDOW))
            if i not in ruled:
                ruled[i] = tag_spans(len(text), rule_spans(text))
            labels = ruled[i][start:start + WINDOW]
        else:
            text = rnd.choice(contexts)
            at = rnd.randrange(len(text))
            text = restyled(TRIGGER.sub("", text[at:at + 2 * WINDOW]), rnd)
            place = text.find(" ", rnd.randrange(WINDOW)) + 1
            kind = rnd.choice([*KINDS, "phone", None, None])
            value, before = made_up(kind, rnd), rnd.choice(AROUND)[0]
            text = f"{text[:place]}{before}{value}{rnd.choice(AROUND)[1]} {text[place:]}"
            place += len(before)
            start = max(0, place + rnd.randrange(len(value)) - rnd.randrange(WINDOW))
            labels = tag_spans(len(text), [(kind, place, place + len(value))] if kind else [])[start:start + WINDOW]
        window = character_classes(text[start:start + WINDOW])
        chars[n, :len(window)], tags[n, :len(labels)] = window, labels
    return chars, tags


def recall_of_additions(tagger: Tagger, contexts: list[str], seed: int, count: int = 60) -> dict[str, float]:
    """Share of made-up values beyond the rules' forms that are found exactly, by kind, inside ``contexts``."""
    rnd = random.Random(seed)
    contexts = [TRIGGER.sub("", c) for c in contexts if c] or [" "]
    shares = {}
    for kind in ("email", "card", "phone"):  # an IP address has one form
        texts, wanted = [], []
        while len(texts) < count:
            value, context = made_up(kind, rnd), rnd.choice(contexts)
            if not rule_spans(value):
                at = rnd.randrange(len(context) + 1)
                lead = context[max(0, at - WINDOW):at] + " "
                texts.append(f"{lead}{value} {context[at:at + WINDOW]}")
                wanted.append((kind, len(lead), len(lead) + len(value)))
        shares[kind] = sum(w in spans for w, (_, spans) in zip(wanted, all_spans(texts, tagger))) / count
    return shares


def train_tagger(docs: DataFrame, windows: int = TRAINED_WINDOWS, hidden: int = 24, epochs: int = 8, seed: int = 7,
                 recall: float = 0.9, rounds: int = 3) -> Tagger:
    """Train on windows made from at most ``CONTEXT_TEXTS`` texts of ``docs``, drawn by hash among those with digits.

    Training goes on with new windows, ``rounds`` times at most, until the tagger finds
    the share ``recall`` of held-out values of every kind that it adds.
    """
    around_digits = F.regexp_extract("text", "(?s).{0,2000}[0-9@].{0,2000}", 0)
    candidates = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("h"), "text")
    # Only hashes are ordered, so that no task sends texts that are not drawn.
    last = candidates.select("h").distinct().orderBy("h").limit(CONTEXT_TEXTS).agg(F.max("h")).first()[0]
    drawn = (candidates.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.min(around_digits).alias("text"))
                       .orderBy("h").collect())
    contexts = [row["text"] for row in drawn]
    tagger = Tagger.fresh(1 + 2 * len(KINDS), hidden, seed)
    for number in range(rounds):
        chars, tags = training_windows(contexts, windows, seed + number)
        tagger.fit(chars, tags, epochs, batch=60, rate=0.02 / (1 + number), seed=seed + number)
        if min(recall_of_additions(tagger, contexts, seed + 100).values()) >= recall:
            break
    return tagger


def stored_tagger(docs: DataFrame, folder: str) -> Tagger:
    """The tagger whose weights lie in ``folder``; where there are none yet, one trained on ``docs`` and stored there."""
    spark = docs.sparkSession
    schema = "name string, shape array<int>, weights binary"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)  # creates the folder
    rows = spark.read.schema(schema).parquet(folder).collect()  # a dozen small arrays
    if not rows:
        tagger = train_tagger(docs)
        rows = [(name, list(w.shape), bytearray(w.astype("<f4").tobytes())) for name, w in tagger.weights.items()]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)
        return tagger
    return Tagger({r["name"]: np.frombuffer(r["weights"], "<f4").reshape(r["shape"]) for r in rows})


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``base`` (the rules' spans) and ``spans`` (all) for every row of ``docs``.

    Spans are structs of ``kind``, ``start`` and ``end``, in code points, by kind and
    then start.  Null and empty texts have none; repeated rows come back repeated.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [dict(kind=k, start=a, end=b) for k, a, b in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = list(all_spans([t or "" for t in batch.column("text").to_pylist()], tagger))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array([as_rows(f[i]) for f in found], kind) for i in (0, 1)]],
                ["doc_id", "base", "spans"])

    span = "array<struct<kind:string,start:int,end:int>>"
    given = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return given.mapInArrow(rows, f"doc_id long, base {span}, spans {span}")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first one names it."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other columns, rows and null texts stay as they are."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, place = batch.column("text").to_pylist(), batch.schema.get_field_index("text")
            found = all_spans([t or "" for t in texts], tagger)
            masked = [t if not spans else mask(t, spans) for t, (_, spans) in zip(texts, found)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(masked, batch.schema.field(place).type))

    return in_small_batches(docs).mapInArrow(rows, docs.schema)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the rules' spans, and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, stored_tagger(docs, f"{shared_dir(spark)}/{TAGGER_FOLDER}"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
