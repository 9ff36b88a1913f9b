"""Fill-in-the-middle rows against a plain rewriting of each text, and back again."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import ODD_TEXTS, random_texts

from ridegrid.llm import infill

# Made-up texts, some with the marks themselves or parts of them at line ends.
TEXTS = [*ODD_TEXTS, *random_texts(200), "has <M> inside", "<P>", "a<\n<S\n>b\nP>\n", "\n", "\n\n", "no end", "é\r\nß\n\n🙂",
         "one line\n", "x" * 50 + "\n" + "y" * 7]


def expected(doc_id, text, seed=7, percent=100, spm=50):
    """Columns of one row, worked out the plain way."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < spm:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("step", [3, 1 << 21])
def test_runs_of_texts(step, monkeypatch):
    monkeypatch.setattr(infill, "STEP", step)
    rnd = random.Random(4)
    texts = pa.array([t or "" for t in TEXTS], pa.large_string())[3:]
    for _ in range(5):
        form, cuts = [], []
        for text in texts.to_pylist():
            marked = not text or re.search("<[PSM]>", text)
            form.append("plain" if marked else rnd.choice(["plain", "psm", "spm"]))
            cuts.append([rnd.randrange(2 ** 32), rnd.randrange(2 ** 32)])
        draws = np.array(cuts)
        made = infill.rearrange(texts, np.array(form, object), draws[:, 0], draws[:, 1])
        assert infill.put_back(made["output"], np.array(form, object)).to_pylist() == texts.to_pylist()


def test_rows(spark):
    docs = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no\nid\n", "x", 1), (5, "repeated\nid", "x", 1)] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string, form string, first int").repartition(3)
    for settings in (7, 100, 50), (11, 60, 20):
        rows = infill.restore_texts(infill.fill_in_middle(frame, *settings)).collect()
        wanted = [(*expected(i, t, *settings), t or "") for i, t, _, _ in docs]
        assert sorted(map(str, map(tuple, rows))) == sorted(map(str, wanted))
    assert infill.restore_texts(infill.fill_in_middle(frame.limit(0))).count() == 0


def test_other_marks(spark):
    marks = ("<fim_prefix>", "<fim_suffix>", "<fim_middle>")
    frame = spark.createDataFrame([(i, f"<P>{i}\nline\n" * i) for i in range(40)], "doc_id long, text string")
    rows = infill.restore_texts(infill.fill_in_middle(frame, marks=marks), marks).collect()
    assert all(r["restored"] == f"<P>{r['doc_id']}\nline\n" * r["doc_id"] for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    with pytest.raises(ValueError, match="overlap"):
        infill.fill_in_middle(frame, marks=("aba", "x", "y"))


def test_digests(spark, sf_small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = infill.run_fill_in_middle(spark, sf_small).collect()
    assert len(found) == len(texts)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for r in found:
        wanted = expected(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r) == (*wanted[:5], sha(wanted[5]), sha(texts[r["doc_id"]] or ""))
