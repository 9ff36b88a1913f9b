"""Benchmark overlap against a brute-force version on small invented texts."""

import hashlib
import random
import re

from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from ridegrid.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, passage in items:
            other = words(passage)
            n = min(13, len(other))
            windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out)


def invented():
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["Éa", "éa", "ΑΣ", "BIG", "big", "x.y"]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(rnd.randrange(13, 40))) for i in range(12)]
    items += [(12, text(13)), (13, text(12)), (14, text(8)), (15, "only three words"), (16, "solitaire"), (17, "..."), (18, None), (2, items[2][1])]
    docs = [(i, text(rnd.randrange(0, 120))) for i in range(40)]
    for i in range(40, 160):
        passage = (rnd.choice(items)[1] or "").split(" ")
        start = rnd.randrange(max(1, len(passage) - 12))
        part = passage[start:start + rnd.randrange(10, 30)]
        docs.append((i, ", ".join([text(rnd.randrange(0, 60)), " ".join(part).upper() if i % 3 else " ".join(part), text(rnd.randrange(0, 400))])))
    docs += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs += [(2000, docs[50][1]), (2000, docs[50][1]), (2001, " ".join(t or "" for _, t in items))]
    return docs, items


def test_overlap_matches_brute_force(spark):
    docs, items = invented()
    frame = spark.createDataFrame([(*d, 1, "z") for d in docs], "doc_id long, text string, n_hit int, items string")
    found = dc.contamination(frame, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == brute(docs, items)


def test_a_passage_of_many_items_and_texts(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    items = [(i, f"{passage} own{i}") for i in range(2000)]
    docs = [(i, f"d{i} {passage} " + f"e{i} " * (i % 7)) for i in range(200)] + [(1000 + i, passage) for i in range(300)]
    found = dc.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    wanted = sorted(map(str, range(2000)))
    assert sorted(found.where(F.col("items") == F.array(*map(F.lit, wanted))).select("doc_id", "n_words", "n_hit").collect()) == [
        (i, len(text.split()), 30) for i, text in docs]


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = dc.contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_clean_documents_stay(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, passage, "a"), (2, "clean text", "b"), (3, None, "c"), (None, "clean too", "d"), (5, passage + " q" * 400, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    kept = dc.drop_contaminated(docs, spark.createDataFrame([(7, passage)], "item_id int, text string"))
    assert kept.columns == docs.columns
    assert sorted(r["item_id"] for r in kept.collect()) == ["b", "c", "d", "e"]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(None, passage, "a"), (None, "clean", "b"), (None, None, "c"), (4, passage, "d"), (4, "clean too", "e"), (4, "clean too", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = dc.drop_contaminated(docs, spark.createDataFrame([(7, passage)], "item_id int, text string"))
    assert kept.columns == docs.columns
    assert sorted(r["text_key"] for r in kept.collect()) == ["b", "c", "e", "e"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert dc.contamination(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert tuple(dc.contamination(one, items).first()) == (1, 2, 0, [], False)


def test_query_gives_items_by_digest(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(20))
    spark.createDataFrame([(1, passage), (2, "b")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, passage), (9, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in dc.run_benchmark_overlap(spark, str(tmp_path)).collect()}
    assert found == {1: (20, 20, 2, hashlib.sha256(b"10,9").hexdigest(), True), 2: (1, 0, 0, hashlib.sha256(b"").hexdigest(), False)}
