"""SimHash near duplicates against a brute-force version on small invented texts."""

import random
import re

import xxhash

from ridegrid.llm import simhash_dedup as sd


def slow_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > n / 2)


def brute_components(docs):
    prints = [slow_fingerprint(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, f"{prints[i]:016x}", least[find(i)]) for i, (doc_id, _) in enumerate(docs))


def invented_docs():
    """Made-up texts: near copies of one long text, exact copies, empty, null and short ones."""
    rnd = random.Random(5)
    words = ["w%d" % i for i in range(60)] + ["Éa", "éa", "ABC"]
    base = [rnd.choice(words) for _ in range(150)]
    texts = []
    for _ in range(120):
        near = list(base)
        near[rnd.randrange(len(near))] = rnd.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 40))) for _ in range(60)]
    texts += ["", None, "  \t\n", "one", "one", "Two words", "two words", "x " * 3000, texts[0], texts[0]]
    return [(1000 - i, t) for i, t in enumerate(texts)]


def test_groups_match_brute_force(spark):
    docs = invented_docs()
    frame = spark.createDataFrame([(i, t, "s", 7) for i, t in docs], "doc_id long, text string, fp string, component_id long")
    found = sorted(map(tuple, sd.near_duplicate_groups(frame).collect()))
    assert found == brute_components(docs)


def test_crowded_keys_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(sd, "CELL", 8)
    docs = invented_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, sd.near_duplicate_groups(frame).collect())) == brute_components(docs)


def test_long_text_is_counted_in_parts(monkeypatch):
    text = " ".join(f"a{i % 97} b{i % 13}" for i in range(900))
    monkeypatch.setattr(sd, "COUNTED_AT_ONCE", 100)
    assert sd.fingerprint(text) == slow_fingerprint(text)


def test_every_close_pair_shares_a_block_choice():
    rnd = random.Random(1)
    masks = [m % (1 << 64) for m in sd.block_masks(3)]
    for _ in range(300):
        a = rnd.getrandbits(64)
        b = a ^ sum(1 << i for i in rnd.sample(range(64), 3))
        assert any(a & m == b & m for m in masks)


def test_one_document_stays_per_group(spark):
    rows = [(3, "a b c d", "x"), (1, "a b c d", "y"), (1, "a b c d", "y"), (9, "other words stand here", "z"), (None, "a b c d", "n")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, least string")
    kept = sd.keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_different_texts_with_one_id_both_stay(spark):
    rows = [(1, "a b c d", "x"), (1, "other words stand here", "y"), (2, "a b c d", "z"), (1, "A b c d", "x")]
    kept = sd.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, text_key string")).collect()
    assert sorted(r["text_key"] for r in kept) == ["x", "y"]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert sd.near_duplicate_groups(frame).count() == 0
    assert sd.keep_one_per_group(frame).count() == 0
