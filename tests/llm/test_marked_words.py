"""SentencePiece ids and decoded texts against the library itself."""

import hashlib
import os

import pyarrow as pa
import pytest
from odd_texts import ODD_TEXTS, random_texts
from sentencepiece import SentencePieceProcessor

from ridegrid.llm import marked_words

# Made-up texts with markers, control strings and characters that only byte pieces cover.
TEXTS = [*ODD_TEXTS, *random_texts(400), "▁", "a▁b ▁▁c▁", "<s></s><unk> <0x0A>", "⁇ \x00 \x00", "  ",
         "a ", " a", "　", "\U0001fae0" * 3 + " \U0001fae0", "word " * 5000, "no-blank" * 20000]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def flat(runs):
    return [x for run in runs for x in run.to_pylist()]


def test_ids_and_texts_equal_the_library_s(path, library, monkeypatch):
    codec = marked_words.PieceCodec(marked_words.read_model(path))
    wanted = [library.encode(t or "", add_eos=True) for t in TEXTS]
    for limit in 4_000_000, 50:  # together, and nearly one by one with a full table of words
        monkeypatch.setattr(marked_words.slices, "__defaults__", (limit,))
        assert flat(codec.encode(pa.array(TEXTS))) == wanted
        assert flat(codec.encode(pa.array(TEXTS)[7:90])) == wanted[7:90]
        assert flat(codec.decode(pa.array(wanted, pa.list_(pa.int32())))) == [library.decode(i) for i in wanted]
    assert flat(codec.encode(pa.array([], pa.string()))) == []
    monkeypatch.setattr(marked_words, "REMEMBERED", 3)
    assert flat(codec.encode(pa.array(TEXTS))) == wanted


def test_lists_that_no_text_gives(path, library):
    codec = marked_words.PieceCodec(marked_words.read_model(path))
    lists = [[], [2], [1, 1, 264], [264, 1, 264], [0], [264, 0, 264], [200, 264], [264, 250], [35, 264], [28705, 28705], None]
    assert flat(codec.decode(pa.array(lists, pa.list_(pa.int32())))) == [library.decode(x or []) for x in lists]


def test_tables(spark, path, library):
    docs = [(i, t, i, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 0, "x"), (3, "repeated id", 0, "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, ids int, n_tokens string").repartition(3)
    found = marked_words.decode_ids(marked_words.encode_texts(frame, path), path).collect()
    wanted = [(i, library.encode(t or "", add_eos=True)) for i, t, _, _ in docs]
    assert sorted((str(r["doc_id"]), r["ids"], r["text"]) for r in found) == sorted((str(i), x, library.decode(x)) for i, x in wanted)
    assert marked_words.decode_ids(marked_words.encode_texts(frame.limit(0), path), path).count() == 0


def test_digests(spark, sf_small, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = marked_words.run_encode_pieces(spark, sf_small).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r["doc_id"]], add_eos=True)
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
