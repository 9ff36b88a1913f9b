"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every run of consecutive 8-word hashes that fits into a 13-word window, the
smallest is a fingerprint.  Two texts that share 13 words in a row share the whole
run, hence its smallest hash: joining fingerprints misses no such span, at a
fraction of the rows that all hashes would take.  The windows of texts with a joined
fingerprint are then looked up one by one, which extends each hit over all its words.

Built-in functions only; the join carries 64-bit hashes, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.word_windows import covered_words, gram, split_words, with_gram_hashes
from ridegrid.operators.joins import size_checked_broadcast
from ridegrid.session import fresh_run_dir

WINDOW = 13
GRAM = 8
# A document is contaminated when at least one word in so many is hit.
CONTAMINATED_FROM = 20
# Everything but digits, ASCII letters and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _text_key() -> Column:
    return F.unhex(F.md5(_text_or_empty()))


def _with_words(texts: DataFrame, exact: bool) -> DataFrame:
    """Add window hashes over lower-cased words.

    ``exact`` lower-cases A-Z alone.  Otherwise all letters are lower-cased,
    which is faster and can only make more words equal.
    """
    fold = (lambda w: F.translate(w, UPPER, LOWER)) if exact else F.lower
    hashed = texts.withColumn("g1", F.transform(split_words(F.col("text"), SEPARATORS), lambda w: F.xxhash64(fold(w))))
    return with_gram_hashes(hashed)


def _fingerprints(texts: DataFrame, short_lengths: list[int]) -> DataFrame:
    """Add ``prints``: winnowed hashes, and all windows of each length in ``short_lengths``.

    The guarantee starts at 13 words, so shorter benchmark items are looked up
    by windows of their own length.
    """
    hashed = _with_words(texts, exact=False)
    least, reach, run = "m1", 1, WINDOW - GRAM + 1
    hashed = hashed.withColumn(least, F.slice("g8", 1, F.greatest(F.size("g1") - (GRAM - 1), F.lit(0))))
    while reach < run:
        step = min(reach, run - reach)
        column = F.col(least)
        least = f"m{reach + step}"
        # Where the shifted array has ended, least() keeps the value it has.
        hashed = hashed.withColumn(
            least, F.zip_with(column, F.slice(column, step + 1, F.size(column)), lambda a, b: F.least(a, b)))
        reach += step
    whole = F.slice(least, 1, F.greatest(F.size("g1") - (WINDOW - 1), F.lit(0)))
    return hashed.withColumn("prints", F.array_distinct(F.concat(whole, *[gram(n) for n in short_lengths])))


def _windows_of_items(items: DataFrame, lengths: list[int]) -> DataFrame:
    """Each different window of the items once: ``length``, ``hash`` and ``ids``, the sorted items that hold it."""
    windows = F.coalesce(*[F.when(F.col("n") == n, gram(n)) for n in lengths])
    return (items.select("item_id", F.col("n").alias("length"), F.explode(F.array_distinct(windows)).alias("hash"))
                 .groupBy("length", "hash").agg(F.array_sort(F.collect_set("item_id")).alias("ids")))


def _windows_of_texts(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Every window of ``texts`` with one of ``lengths``: ``text_key``, ``start``, ``length`` and ``hash``."""
    texts = _with_words(texts, exact=True)
    for n in lengths:
        texts = texts.withColumn(f"own{n}", gram(n))

    def placed(n: int) -> Column:
        return F.transform(f"own{n}", lambda value, at: F.struct(at.alias("start"), F.lit(n).alias("length"), value.alias("hash")))

    return texts.select("text_key", F.explode(F.concat(*map(placed, lengths))).alias("window")).select("text_key", "window.*")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark overlap of every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  A benchmark window is 13 words in a
    row, or a whole item of fewer words.  Returns for each row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids, as sorted strings, of items with an occurring
    window) and ``contaminated`` (5 % of the words or more are hit).

    Null texts have no words and are clean.  Items without words match nothing;
    items without an id mark words but are not listed.  Repeated documents come
    back repeated, repeated items count once.
    """
    return _keyed_contamination(docs, benchmark).drop("text_key")


def _keyed_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`contamination` with ``text_key``, the digest of the row's text."""
    spark = docs.sparkSession
    items = _with_words(benchmark.select(F.col("item_id").cast("string"), _text_or_empty().alias("text")).distinct(), True)
    items = items.withColumn("n", F.least(F.size("g1"), F.lit(WINDOW))).where("n > 0")
    # At most twelve lengths.
    short = sorted(r["n"] for r in items.where(F.col("n") < WINDOW).select("n").distinct().collect())
    lengths = [*short, WINDOW]

    run_dir = fresh_run_dir(spark, "fingerprints")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    keyed = docs.select("doc_id", _text_or_empty().alias("text"), _text_key().alias("text_key"))
    doc_prints = stored(_fingerprints(keyed, short).select("doc_id", "text_key", F.size("g1").cast("long").alias("n_words"), "prints"),
                        "documents")
    item_prints = stored(_fingerprints(items, short).select(F.explode("prints").alias("print")).distinct(), "benchmark")
    # Windows held by the same items share their list, so a passage of many items is listed once, not per window.
    windows = stored(_windows_of_items(items, lengths).withColumn("list_key", F.xxhash64("ids")), "windows")
    lists = stored(windows.groupBy("list_key").agg(F.first("ids").alias("ids")), "lists")

    # Copies of a text share its key and are looked up once.
    prints, _ = size_checked_broadcast(item_prints)
    met = stored(doc_prints.select("text_key", F.explode("prints").alias("print")).join(prints, "print", "left_semi")
                           .select("text_key").distinct(), "met")
    texts = keyed.select("text_key", "text").join(size_checked_broadcast(met)[0], "text_key", "left_semi").dropDuplicates(["text_key"])
    known, _ = size_checked_broadcast(windows.select("length", "hash", "list_key"))
    found = stored(_windows_of_texts(texts, lengths).join(known, ["length", "hash"]), "hits")
    words = found.groupBy("text_key").agg(covered_words(F.array_sort(F.collect_set(F.struct("start", "length")))).alias("n_hit"))
    ids = (found.select("text_key", "list_key").distinct().join(lists, "list_key")
                .groupBy("text_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("items")))
    # As a written table, so that adaptive execution can split the many copies of one text in the last join.
    hits = stored(words.join(ids, "text_key"), "results")

    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (doc_prints.select("doc_id", "text_key", "n_words").join(hits, "text_key", "left").select(
        "text_key", "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_FROM >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    The text alone decides, so rows with a null or repeated ``doc_id`` are told apart.
    """
    bad = _keyed_contamination(docs, benchmark).where("contaminated").select(F.col("text_key").alias("bad_key")).distinct()
    return docs.join(bad, _text_key() == bad["bad_key"], "left_anti")


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document in ``data_dir``; the items are given by count and digest."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
