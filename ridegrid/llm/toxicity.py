"""Toxicity scores: gradient-boosted trees over dense features of a text.

The features are densities: of words from a lexicon, of lexicon words near a
second-person pronoun, of capitals, punctuation and disguised words.  The lexicon
itself is learned from labelled texts, so it follows any language or slang that the
labels know.  Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegrid.llm.arrow_batches import in_small_batches
from ridegrid.session import shared_dir

# Labelled texts used for fitting, at most; a fixed share of larger sets is drawn by hash.
FITTED_ROWS = 20_000
LEXICON_WORDS = 5_000
# A word enters the lexicon if chance explains its labels in less than one word in so many.
CHANCE = 20
# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer eure "
    "tú ti usted ustedes vos vuestro vuestra su sus".split())
NEAR = 6
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$", "oieastas")
CAPITALS = re.compile("[^A-Z]+")
WORDS = re.compile(r"[^\W_]+(?:[@$*][^\W_]+)*").findall
FEATURES = ("lexicon", "lexicon_distinct", "lexicon_strength", "near_reader", "disguised", "capitals", "punctuation",
            "exclamations", "log_words")


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of a whole text, in the order of ``FEATURES``; all 0 without words."""
    text = text or ""
    words = WORDS(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    disguised = 0
    for i, w in enumerate(words):
        if not w.isalpha() and (plain := w.translate(DISGUISES)) != w and plain in lexicon and w not in lexicon:
            disguised += 1
            hits.append(i)
            words[i] = plain
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    size = len(text)
    letters = sum(map(text.count, ",.;:?!"))
    return [100 * len(hits) / n, float(len({words[i] for i in hits})), sum(lexicon[words[i]] for i in hits) / math.sqrt(n),
            100 * near / n, 100 * disguised / n, len(CAPITALS.sub("", text)) / size, letters / size,
            text.count("!") / size, math.log(n)]


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Words that labelled texts (``text``, ``toxic``) tie to toxicity, each with its log-odds.

    Copies must not turn their ordinary words into signs of toxicity, so what
    is counted is the different words in front of a word, not its occurrences.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}@$*]+"), lambda w: w != "")
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"))
    contexts = (texts.select("toxic", words.alias("words")).select("toxic", F.explode(pairs).alias("p"))
                     .select("toxic", "p.before", "p.word").where("word IS NOT NULL")
                     .groupBy("word", "before").agg(F.max("toxic").alias("any"), F.min("toxic").alias("all")))
    counted = (contexts.groupBy("word").agg(F.count("*").alias("n"), F.sum((F.col("any") + F.col("all")) / 2).alias("toxic"))
                       .where("n >= 3").checkpoint())
    base = counted.agg((F.sum("toxic") + 1) / (F.sum("n") + 2), F.count("*")).first()
    if not base[1]:
        return {}
    usual, share = base[0], (F.col("toxic") + 0.01) / (F.col("n") + 0.02)
    # Chernoff's bound on the chance of so many toxic contexts at the usual share.
    surprise = F.col("n") * (share * F.log(share / usual) + (1 - share) * F.log((1 - share) / (1 - usual)))
    strength = F.log((F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5)) - math.log(usual / (1 - usual))
    chosen = (counted.where((share > 0.5) & (surprise > math.log(CHANCE * base[1])))
                     .select("word", strength.alias("strength"))
                     .orderBy(F.desc("strength"), "word").limit(LEXICON_WORDS))
    return {row["word"]: row["strength"] for row in chosen.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float], keep: str) -> DataFrame:
    """``keep`` (one column's name) and the feature array of each row of ``docs``.

    If ``keep`` is a struct, the text is its field.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column("kept")
            texts = pc.struct_field(kept, "text") if pa.types.is_struct(kept.type) else batch.column("text")
            found = [features(t, lexicon) for part in range(0, len(texts), 500) for t in texts.slice(part, 500).to_pylist()]
            yield pa.RecordBatch.from_arrays([kept, pa.array(found, pa.list_(pa.float64()))], ["kept", "features"])

    kind = docs.schema[keep].dataType.simpleString()
    given = [F.col(keep).alias("kept")]
    if not isinstance(docs.schema[keep].dataType, StructType):  # a struct brings its own text
        given.append(F.col("text").cast("string").alias("text"))
    rows_of = in_small_batches(docs).select(*given)
    return rows_of.mapInArrow(rows, f"kept {kind}, features array<double>").withColumnRenamed("kept", keep)


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    # Calibration: probabilities at ascending outputs of the trees, straight lines between.
    outputs: list[float]
    probabilities: list[float]
    base_rate: float

    def score(self, docs: DataFrame, keep: str = "doc_id") -> DataFrame:
        """``keep`` and ``score`` (0 to 1) for each row of ``docs``; null and empty texts have one too."""
        if self.trees is None:
            return docs.select(keep, F.lit(self.base_rate).alias("score"))
        vectors = with_features(docs, self.lexicon, keep).withColumn("features", array_to_vector("features"))
        return self.trees.transform(vectors).select(keep, self._calibrated(tree_output()).alias("score"))

    def _calibrated(self, output: Column) -> Column:
        points = list(zip(self.outputs, self.probabilities))
        score = F.when(output <= points[0][0], points[0][1])
        for (x0, y0), (x1, y1) in zip(points, points[1:]):
            score = score.when(output <= x1, y0 + (output - x0) * ((y1 - y0) / (x1 - x0) if x1 > x0 else 0.0))
        return score.otherwise(points[-1][1])


def tree_output() -> Column:
    return vector_to_array("probability")[1]


def fit_toxicity(labelled: DataFrame, max_rows: int = FITTED_ROWS, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit a model on ``labelled``: ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Rows with a null label are ignored.  Of more than ``max_rows`` rows a share is
    drawn by a hash of ``doc_id``, so the same rows are drawn each time.  Three
    quarters fit the lexicon and the trees, the rest calibrates them.  If one
    of the classes is missing, every score is the share of toxic labels.
    """
    shared_dir(labelled.sparkSession)
    known = labelled.where("toxic IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                                       F.col("toxic").cast("int").alias("toxic"))
    n = known.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = min(1.0, max_rows / max(n, 1))
    drawn = known.where(draw <= share).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    drawn = drawn.repartition(max(1, min(16, n // 500))).checkpoint()
    counts = {(r["calibrates"], r["toxic"]): r["count"] for r in drawn.groupBy("calibrates", "toxic").count().collect()}
    toxic, total = sum(c for k, c in counts.items() if k[1] == 1), sum(counts.values())
    base_rate = toxic / total if total else 0.0
    if not (counts.get((False, 0)) and counts.get((False, 1))):
        return ToxicityModel({}, None, [], [], base_rate)

    lexicon = learn_lexicon(drawn.where("NOT calibrates"))
    tagged = drawn.withColumn("label", F.col("toxic") + 2 * F.col("calibrates").cast("int"))
    rows = (with_features(tagged, lexicon, "label")
            .select((F.col("label") % 2).cast("double").alias("toxic"), (F.col("label") >= 2).alias("calibrates"),
                    array_to_vector("features").alias("features")).coalesce(2).checkpoint())
    fitted = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, seed=1).fit(rows.where("NOT calibrates"))
    # With few labels the fitting rows calibrate too.
    held = rows if min(counts.get((True, 0), 0), counts.get((True, 1), 0)) < 50 else rows.where("calibrates")
    outputs = fitted.transform(held).select("toxic", tree_output().alias("output"))
    calibration = IsotonicRegression(featuresCol="output", labelCol="toxic").fit(outputs)
    return ToxicityModel(lexicon, fitted, calibration.boundaries.toArray().tolist(),
                         calibration.predictions.toArray().tolist(), base_rate)


def held_out() -> Column:
    """Every fifth document by checksum of its id is never used for fitting."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic``) cover and that are not held out."""
    own = labels.where(~held_out()).select("doc_id", "toxic").where("toxic IS NOT NULL").dropDuplicates(["doc_id"])
    return fit_toxicity(docs.select("doc_id", "text").join(own, "doc_id"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose score is below 0.5, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("_row"))
    return model.score(whole, "_row").where("score < 0.5").select("_row.*")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))
