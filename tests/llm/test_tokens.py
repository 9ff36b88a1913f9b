"""Token counts and packing against the tokenizer library itself."""

import gc
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import ODD_TEXTS, random_texts
from tokenizers import Tokenizer

from ridegrid.llm import chunked_bpe, packing, token_counts

TEXTS = ODD_TEXTS + random_texts(300)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_whole_texts_ids(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    whole = Tokenizer.from_file(path)
    encoder = chunked_bpe.ChunkEncoder(chunked_bpe.read_tokenizer(path))
    texts = TEXTS + TEXTS[:20]
    for text, ids in zip(texts, encoder.ids(pa.array(texts)), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_known_chunks_take_little_memory(tokenizer_dir):
    encoder = chunked_bpe.ChunkEncoder(chunked_bpe.read_tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json")))
    list(encoder.ids(pa.array(["warm up"])))
    n = 50_000
    texts = pa.array([" ".join(f"w{i:x}" for i in range(at, at + 100)) for at in range(0, n, 100)])  # made-up words
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        first = [ids.tolist() for ids in encoder.ids(texts)]
        again = [ids.tolist() for ids in encoder.ids(texts)]
        assert first == again
        del first, again
        gc.collect()
        kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert kept < 80 * n


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, digest string")


def test_counts_and_cache(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = sorted((i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
                      for i, t in enumerate(TEXTS))
    cache = str(tmp_path / "cache")
    for docs in (frame(spark), frame(spark)):
        found = token_counts.token_counts(docs, path, cache, token_counts.squeeze_space)
        assert sorted(map(tuple, found.collect())) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() < len(TEXTS)
    # Another tokenizer's counts live beside them.
    other = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    token_counts.token_counts(frame(spark), other, cache).collect()
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2


def test_stored_counts_are_used(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    cache = str(tmp_path / "cache")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    token_counts.token_counts(docs, path, cache).collect()
    kept = spark.read.parquet(cache)
    kept.selectExpr("tokenizer", "digest", "77L n_tokens").write.mode("append").parquet(cache)
    assert token_counts.token_counts(docs, path, cache).first()["n_tokens"] == 77


def check_packing(docs, packed, tokenizer, window):
    """Every id in exactly one piece, sequences gapless and within the window."""
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == {i for i, _ in docs}
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[doc_id], key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == list(np.cumsum([0] + [r["length"] for r in pieces])[:-1])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist() == ids
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == list(np.cumsum([0] + [r["length"] for r in pieces])[:-1])
        used = sum(r["length"] for r in pieces)
        assert used <= window
        assert {r["padding"] for r in pieces} == {0 if used.bit_count() == 1 else window - used}


@pytest.mark.parametrize("window", [64, 2048])
def test_packing_round_trip(spark, tokenizer_dir, window):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    packed = packing.pack_documents(frame(spark).repartition(3), path, window).collect()
    check_packing(list(enumerate(TEXTS)), packed, Tokenizer.from_file(path), window)


def test_documents_keep_their_order_and_fill_windows(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = [(i, "A short made up sentence stands here. " * (i % 50)) for i in range(2000)]
    packed = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), path).collect()
    check_packing(docs, packed, Tokenizer.from_file(path), 2048)
    packed.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    order = [(r["doc_id"], r["start"]) for r in packed]
    assert order == sorted(order)
    padding = sum({r["sequence_id"]: r["padding"] for r in packed}.values())
    assert padding < 0.01 * sum(r["length"] for r in packed)


def test_cuts_are_the_cheapest():
    rnd = np.random.default_rng(2)
    for _ in range(60):
        at = np.concatenate([[0], np.cumsum(rnd.integers(1, 9, 25))])
        cost = rnd.integers(0, 12, 26)
        best = [0] + [10 ** 9] * 25
        for j in range(1, 26):
            best[j] = min(best[i] + 20 - (at[j] - at[i]) + cost[j] for i in range(j) if at[j] - at[i] <= 20)
        cuts = [0] + packing.choose_cuts(at, cost, 20)
        assert cuts[-1] == 25
        assert sum(20 - (at[b] - at[a]) + cost[b] for a, b in zip(cuts, cuts[1:])) == best[25]


def test_empty_tables(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert packing.pack_documents(frame(spark, []), path).count() == 0
    assert token_counts.token_counts(frame(spark, []), path, str(tmp_path / "c")).count() == 0
