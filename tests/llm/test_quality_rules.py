"""Base counts against plain Python, and the voting model on invented documents."""

import random
import re

from odd_texts import ODD_TEXTS

from ridegrid.llm import quality_rules as qr


def base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    at, repeated = {}, set()
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in at.values():
        if len(places) > 1:
            repeated.update(p + k for p in places for k in range(8))
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated),
            n < 20 or 100 * len(repeated) > 30 * n)


def invented():
    rnd = random.Random(8)
    vocabulary = ["the", "of", "and", "to", "in"] + [f"word{i}" for i in range(60)]
    good = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randrange(60, 200))) + "." for _ in range(150)]
    bad = [re.sub(" ", "### ", t).upper() for t in good[:20]] + [" | ".join(f"cell{rnd.random()}" for _ in range(80)) for _ in range(20)]
    passage = " ".join(vocabulary[:30])
    mixed = [passage + "\n" + good[0] + "\n" + passage, "a line\na line\n\n a line\na line", "x " * 500, passage * 2]
    return good, bad, list(ODD_TEXTS) + mixed


def test_base_counts(spark):
    good, _, odd = invented()
    texts = odd + good[:5]
    frame = spark.createDataFrame([(i, t, 0, "w") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, words string")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r["doc_id"]: tuple(r[f] for f in fields) for r in qr.judge_quality(frame).collect()}
    assert found == {i: base(t) for i, t in enumerate(texts)}


def test_votes_tell_good_from_bad_without_labels(spark):
    good, bad, _ = invented()
    frame = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    judged = qr.judge_quality(frame)
    assert not re.search("Python|Arrow|Pandas", judged._jdf.queryExecution().toString())
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert kept == set(range(len(good)))


def test_estimated_accuracies():
    """Rule a errs in one vote of ten, b in four of ten, c never votes; votes drawn from a made-up truth."""
    rnd = random.Random(3)
    counts = {}
    for _ in range(20_000):
        truth = 1 if rnd.random() < 0.7 else -1
        votes = tuple(truth if rnd.random() < p else -truth for p in (0.9, 0.85, 0.6)) + (0,)
        counts[votes] = counts.get(votes, 0) + 1
    model = qr.fit_votes(sorted(counts.items()), ["a", "b", "weak", "silent"])
    assert 0.5 < model.start < 1.2
    assert model.weights["a"][1] > model.weights["weak"][1] > 0 > model.weights["weak"][-1] > model.weights["a"][-1]
    assert abs(model.weights["silent"][0]) < 0.01


def test_empty_table(spark):
    assert qr.judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
