"""Vector codes against a plain search through all entries."""

import hashlib
import math

import numpy as np
import pytest

from ridegrid.llm import vector_codes as vc


@pytest.mark.parametrize(("n", "spread"), [(1, 5), (7, 3), (64, 2), (64, 60), (64, 1 << 26)])
def test_nearest_entry(n, spread):
    rnd = np.random.default_rng(n + spread)
    entries = rnd.integers(-spread, spread + 1, (n, 4))
    entries[n // 2:] = entries[: n - n // 2] if spread == 60 else entries[n // 2:]  # repeated entries tie
    points = rnd.integers(-spread, spread + 1, (3000, 4))
    squared = ((points[:, None] - entries) ** 2).sum(2)
    found, error = vc.EntrySearch(entries).nearest(points)
    assert (found == squared.argmin(1)).all() and (error == squared.min(1)).all()


def plain_codes(rows, parts=16):
    """The same codebooks and codes by loops over all entries, for (vec_id, vector, label) rows."""
    kept = sorted((i, tuple(math.floor(256 * x) for x in v), label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts

    def part(vector, p):
        return vector[p * width:(p + 1) * width]

    books = [[part(v, p) for _, v, _ in kept[:64]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), e) for e, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(part(v, p), book)[1], []).append(part(v, p))
            for e, members in groups.items():
                book[e] = tuple(sum(xs) // len(members) for xs in zip(*members))
    coded = []
    for i, v, label in kept:
        found = [nearest(part(v, p), books[p]) for p in range(parts)]
        coded.append((i, label, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)))
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    return coded, hashlib.sha256(flat.encode()).hexdigest()


def made_up_rows(n, seed=1):
    rnd = np.random.default_rng(seed)
    rows = [(i, [float(np.float32(x)) for x in rnd.normal(0, 0.2, 32)], int(rnd.integers(4)) or None) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [None] + [0.0] * 31, 1), (n + 2, [math.nan] * 32, 1), (n + 3, [math.inf] * 32, None)]
    return rows + [rows[5], rows[5], (-1, [0.0] * 32, 9)]


SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("n", [3, 700])
def test_codes_and_codebooks(spark, n):
    rows = made_up_rows(n + 3)
    coded, codebooks = vc.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    wanted, digest = plain_codes(rows)
    assert sorted(map(str, map(tuple, coded.collect()))) == sorted(map(str, wanted))
    assert vc.codebooks_digest(codebooks) == digest


def test_decoded_vectors_are_near(spark):
    frame = spark.createDataFrame(made_up_rows(500), SCHEMA)
    coded, codebooks = vc.compress_vectors(frame)
    for r in vc.decode_vectors(coded.join(frame, "vec_id"), codebooks).collect():
        squared = sum((a - b) ** 2 for a, b in zip(r["embedding"], r["approximation"], strict=True))
        assert abs(squared ** 0.5 - r["error"] ** 0.5 / 256) < 32 ** 0.5 / 256


def test_odd_tables(spark):
    def compressed(rows):
        return sorted(map(tuple, vc.compress_vectors(spark.createDataFrame(rows, SCHEMA))[0].select("vec_id", "error").collect()))

    assert compressed([]) == [] == compressed([(1, None, 2)])
    # Vectors of another length have no code; huge components are cut.
    assert compressed([(1, [0.5] * 16, 1), (2, [0.5] * 32, 1), (3, [], 1), (4, [3e38] * 16, 1), (5, [3e38] * 16, 1)]) == [
        (1, 0), (4, 0), (5, 0)]
    with pytest.raises(ValueError, match="parts"):
        compressed([(1, [0.5] * 15, 1)])


def test_label_errors(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    wanted, digest = plain_codes(rows)
    sums = {}
    for _, label, _, error in wanted:
        sums[label] = sums.get(label, 0) + error
    found = vc.run_compress_vectors(spark, sf_small).collect()
    assert sorted(map(tuple, found)) == sorted((i, code, error, sums[label], digest) for i, label, code, error in wanted)
