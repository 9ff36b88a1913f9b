"""Document quality from rules that vote, weighed by weak supervision.

Each rule votes for good or bad text, or abstains.  No labels are needed:
expectation-maximisation over the counts of vote patterns estimates how often each
rule votes either way on good and on bad documents, and with that the probability
that a document is good.  A weak rule then bends the verdict instead of deciding it.

Built-in functions only.  The driver sees one row per vote pattern, at most
3 to the power of the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.word_windows import covered_words, gram, split_words, with_gram_hashes
from ridegrid.session import shared_dir

GOOD, BAD = 1, -1
# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "le", "la", "les", "de", "des", "et", "que", "un",
                  "der", "die", "das", "und", "ein", "mit", "von", "zu", "el", "los", "las", "y", "en", "con", "por", "se"]
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 20
REPEATED_WINDOW = 8
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``measure`` reaches ``bad_from``, good up to ``good_to``, and abstains between.

    With ``bad_from`` below ``good_to`` small measures are the bad ones.
    """

    name: str
    measure: Column
    good_to: float
    bad_from: float

    def vote(self) -> Column:
        if self.bad_from > self.good_to:
            good, bad = self.measure <= self.good_to, self.measure >= self.bad_from
        else:
            good, bad = self.measure >= self.good_to, self.measure <= self.bad_from
        return F.when(bad, BAD).when(good, GOOD).otherwise(0)


def _share(part: str, whole: str = "n_words") -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_rules() -> list[Rule]:
    return [
        Rule("symbols", _share("n_symbols"), 0.05, 0.3),
        Rule("capitals", _share("n_capitals", "word_chars"), 0.1, 0.4),
        Rule("exclamations", _share("n_exclamations"), 0.02, 0.2),
        Rule("function_words", _share("n_function_words"), 0.1, 0.04),
        Rule("repeated_words", _share("n_repeat_words"), 0.02, 0.15),
        Rule("repeated_lines", _share("n_dup_lines", "n_lines"), 0.05, 0.3),
        Rule("word_variety", _share("n_distinct_words"), 0.4, 0.15),
        Rule("length", F.col("n_words").cast("double"), 50, MIN_WORDS - 1),
    ]


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, for every row of ``docs``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length_without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    words = (docs.select("doc_id", text.alias("text"))
                 .withColumn("words", split_words(F.col("text")))
                 .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
                 .withColumn("g1", F.transform("words", lambda w: F.xxhash64(w))))
    hashed = with_gram_hashes(words).withColumn("windows", gram(REPEATED_WINDOW))
    # Most texts repeat no window; only the others are sorted to find where.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.array_sort(F.transform("windows", lambda h, at: F.struct(h.alias("h"), at.alias("at")))))
    hashed = hashed.withColumn("placed", F.coalesce(placed, F.array().cast("array<struct<h:bigint,at:int>>")))

    def neighbour(at: Column) -> Column:
        return F.get(F.col("placed"), at)["h"]

    found = F.filter("placed", lambda p, i: F.coalesce(neighbour(i - 1) == p["h"], F.lit(False))
                     | F.coalesce(neighbour(i + 1) == p["h"], F.lit(False)))
    spans = F.array_sort(F.transform(found, lambda p: F.struct(p["at"].alias("start"), F.lit(REPEATED_WINDOW).alias("length"))))
    function_words = F.filter("words", lambda w: w.isin(FUNCTION_WORDS))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": length_without(SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": covered_words(spans),
        "n_lines": F.size("lines"), "n_capitals": length_without("[A-Z]+"), "n_exclamations": length_without("!+"),
        "n_function_words": F.size(function_words), "n_distinct_words": F.size(F.array_distinct("g1")),
    }
    return hashed.select("doc_id", *[value.cast("long").alias(name) for name, value in counts.items()])


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of good quality: a start value, and what each rule's vote adds."""

    start: float
    weights: dict[str, dict[int, float]]

    def probability(self) -> Column:
        """Probability that a document is good, from its vote columns named like the rules."""
        added = [F.coalesce(*[F.when(F.col(name) == vote, F.lit(w)) for vote, w in votes.items()])
                 for name, votes in self.weights.items()]
        odds = reduce(lambda a, b: a + b, added, F.lit(self.start))
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], names: list[str], steps: int = 200) -> VoteModel:
    """Estimate rule accuracies from ``(votes, number of documents)`` by expectation-maximisation.

    Starts from the number of bad votes, as the rules look for faults; this also
    decides which of the two classes is the good one.  Stops when the estimates stand still.
    Counts are smoothed by one vote of each kind.
    """
    good = [(0.9, 0.4, 0.1)[min(2, votes.count(BAD))] for votes, _ in patterns]
    total = sum(n for _, n in patterns)
    model = VoteModel(0.0, {name: {v: 0.0 for v in (GOOD, 0, BAD)} for name in names})
    for _ in range(steps):
        share = (sum(g * n for g, (_, n) in zip(good, patterns)) + 1) / (total + 2)
        weights = {}
        for i, name in enumerate(names):
            seen = {v: [1.0, 1.0] for v in (GOOD, 0, BAD)}
            for g, (votes, n) in zip(good, patterns):
                seen[votes[i]][0] += g * n
                seen[votes[i]][1] += (1 - g) * n
            all_good, all_bad = (sum(s[k] for s in seen.values()) for k in (0, 1))
            weights[name] = {v: log(s[0] / all_good) - log(s[1] / all_bad) for v, s in seen.items()}
        model = VoteModel(log(share / (1 - share)), weights)
        before = good
        odds = [model.start + sum(weights[name][v] for name, v in zip(names, votes)) for votes, _ in patterns]
        good = [1 / (1 + exp(-max(-500.0, o))) for o in odds]
        if max((abs(a - b) for a, b in zip(before, good)), default=0) < 1e-9:
            break
    return model


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns the counts of :func:`measures`, each rule's vote, ``quality``
    (probability of good quality), ``base_failed`` (under 20 words, or over 30 %
    of them in repeated 8-word windows) and ``kept`` (not failed, and quality at
    least 0.5).  A null text has no words and fails.  Repeated rows are judged alike.
    """
    shared_dir(docs.sparkSession)
    rules = default_rules() if rules is None else rules
    names = [rule.name for rule in rules]
    votes = measures(docs).select("*", *[rule.vote().alias(rule.name) for rule in rules]).checkpoint()
    counted = votes.groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).collect()
    model = fit_votes([(tuple(row[name] for name in names), row["n"]) for row in counted], names)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (votes.withColumn("quality", model.probability()).withColumn("base_failed", failed)
                 .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document in ``data_dir``."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
