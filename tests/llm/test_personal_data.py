"""Personal data: rules against plain patterns, the tagger's gradients and its accuracy. All values are invented."""

import random
import re

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from ridegrid.llm import personal_data as pd
from ridegrid.llm.span_tagger import Tagger


def plain_rules(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, check in rules for m in re.finditer(pattern, text) if check(m[0])]


def test_rules_match_plain_patterns():
    rnd = random.Random(1)
    pieces = ["@", "a", "b.c", "-", "_", ".", " ", "+", "(", "1", "22", "255", "256", "4111111111111111", "é", "%", "\n", "1.2.3.4"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(40))) for _ in range(4000)]
    texts += [" ".join(pd.made_up(rnd.choice(pd.KINDS), rnd) for _ in range(5)) for _ in range(300)]
    for text in texts:
        assert pd.rule_spans(text) == plain_rules(text), text


def test_long_runs_take_linear_time():
    assert pd.rule_spans("a" * 2_000_000 + "@" + "1" * 2_000_000) == []


def test_gradients_are_right():
    chars, tags = pd.training_windows(["some text 12 here", "more 1.2.3.4 text"], 3, 1)
    tagger = Tagger.fresh(9, 4, 2)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    chars, tags = chars[:, :10], tags[:, :10]
    _, grads = tagger.gradients(chars, tags)
    for name, weight in tagger.weights.items():
        place = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        losses = []
        for change in (1e-4, -2e-4):
            weight[place] += change
            losses.append(tagger.gradients(chars, tags)[0])
        weight[place] += 1e-4
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(grads[name][place], rel=1e-3)


@pytest.fixture(scope="module")
def tagger(spark):
    rnd = random.Random(2)
    words = lambda n: " ".join("".join(rnd.choice("abcdefghijklmnoprstuvwyéñü") for _ in range(rnd.randrange(2, 9))) for _ in range(n))
    texts = [f"{words(40)} {pd.made_up(kind, rnd)} {words(40)}" for kind in [*pd.KINDS, None] * 30] + [None, ""]
    return pd.train_tagger(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_held_out_windows_and_additions(tagger):
    chars, tags = pd.training_windows(["other words of a text that training never saw " * 5], 400, 77)
    assert (tagger.decode(chars) == tags).all(1).mean() > 0.85
    # National telephone numbers are none of the rules' forms; dates and bare numbers are no personal data.
    rnd, context = random.Random(9), "text goes on here as before "
    numbers = [f"({rnd.randrange(100, 999)}) {rnd.randrange(100, 999)}-{rnd.randrange(1000, 9999)}" for _ in range(60)]
    texts = [context * 8 + number + " " + context * 8 for number in numbers]
    found = [[text[a:b] for _, a, b in spans] for text, (base, spans) in zip(texts, pd.all_spans(texts, tagger)) if not base]
    assert sum(f == [number] for f, number in zip(found, numbers, strict=True)) >= 48
    clean = [context * 8 + value + " " + context * 8 for value in ["2024-01-02", "version 2.0", "12:30", "1999"] * 5]
    assert sum(bool(spans) for _, spans in pd.all_spans(clean, tagger)) <= 1


@pytest.mark.parametrize("seed", [1, 2])
def test_added_forms_are_found(spark, seed):
    rnd = random.Random(seed)
    texts = [" ".join("".join(rnd.choice("abcdeé,.A") for _ in range(rnd.randrange(2, 9))) for _ in range(60)) + f" {i}" for i in range(80)]
    trained = pd.train_tagger(spark.createDataFrame([(t,) for t in texts], "text string"), seed=seed)
    for contexts in texts, ["Call me, now or later: The Number is here. "], ["Ganz andere Wörter, ohne Zahlen, stehen in diesem Satz. "]:
        assert min(pd.recall_of_additions(trained, contexts, seed + 50).values()) >= 0.9


def test_a_second_run_does_not_train(spark, tmp_path, tagger, monkeypatch):
    monkeypatch.setattr(pd, "train_tagger", lambda docs: tagger)
    first = pd.stored_tagger(spark.createDataFrame([("a",)], "text string"), str(tmp_path / "weights"))
    monkeypatch.setattr(pd, "train_tagger", None)
    second = pd.stored_tagger(spark.createDataFrame([("b",)], "text string"), str(tmp_path / "weights"))
    assert first.weights.keys() == second.weights.keys()
    assert all((first.weights[name] == second.weights[name]).all() for name in first.weights)


def test_find_and_mask(spark, tagger):
    texts = [*ODD_TEXTS, "write to joe.doe@example.com or +1 (555) 123-4567", "née 10.0.0.1", "token = 0b9a12cc8d77ef01aa"]
    frame = spark.createDataFrame([(i, t, "b") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    found = {r["doc_id"]: r for r in pd.find_personal_data(frame, tagger).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i]["base"]] == plain_rules(text or "")
        assert set(found[i]["base"]) <= set(found[i]["spans"])
    masked = pd.mask_personal_data(frame, tagger)
    assert masked.schema == frame.schema
    by_id = {r["doc_id"]: r["text"] for r in masked.collect()}
    n = len(ODD_TEXTS)
    assert [by_id[n], by_id[n + 1], by_id[n + 2]] == ["write to [EMAIL] or [PHONE]", "née [IP]", texts[-1]]
    assert all(by_id[i] == t for i, t in enumerate(ODD_TEXTS))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert pd.find_personal_data(frame, pd.train_tagger(frame, windows=20, epochs=1)).count() == 0
