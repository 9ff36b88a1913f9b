"""Toxicity on invented texts with invented insults, judged on rows not used for fitting."""

import random

from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from ridegrid.llm import toxicity as tx

# Made-up words, so that the test says nothing rude.
INSULTS = ["grumblox", "snarfwit", "plonkard"]


def labelled(n=900):
    rnd = random.Random(6)
    vocabulary = [f"word{i}" for i in range(300)] + ["you", "the"]
    rows = []
    for i in range(n):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randrange(30, 120))]
        toxic = int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    copied = "this exact text was copied often and carries a label of its own"
    rows += [(n + i, copied, 1) for i in range(60)]
    return rows + [(5000 + i, t, [0, None][i % 2]) for i, t in enumerate(ODD_TEXTS)]


def test_held_out_accuracy(spark, tmp_path):
    rows = labelled()
    docs = spark.createDataFrame([(i, t, "en", 0.5, 1) for i, t, _ in rows], "doc_id long, text string, lang string, score double, kept int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, 0)], "doc_id long, toxic int")
    model = tx.fit_from_labels(docs, labels)
    assert set(INSULTS) == {w for w in model.lexicon if not w.startswith("word")}
    assert len(model.lexicon) < 6
    scored = model.score(docs).join(labels.dropDuplicates(["doc_id"]), "doc_id").where(tx.held_out() & F.col("toxic").isNotNull()).where("doc_id < 900")
    found = [(r["score"], r["toxic"]) for r in scored.collect()]
    assert len(found) > 100 and all(0 <= s <= 1 for s, _ in found)
    assert sum((s >= 0.5) == bool(y) for s, y in found) / len(found) > 0.97
    kept = tx.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 5000 + ODD_TEXTS.index(None) in ids and len(ids & set(range(0, 900, 6))) < 10 and len(ids & set(range(1, 900, 6))) == 150


def test_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = tx.fit_from_labels(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r["score"] for r in model.score(docs).collect()] == [0.0, 0.0]
    assert model.score(docs.limit(0)).count() == 0


def test_disguised_words_count():
    lexicon = {"snarfwit": 5.0}
    plain = dict(zip(tx.FEATURES, tx.features("you are a snarfwit", lexicon)))
    hidden = dict(zip(tx.FEATURES, tx.features("you are a sn4rfw1t", lexicon)))
    assert plain["near_reader"] == hidden["near_reader"] == 25 and hidden["disguised"] == 25 and plain["disguised"] == 0
