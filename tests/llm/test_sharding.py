"""Shards: near equal bytes, copies together, slots without gaps."""

import random
import zlib

from odd_texts import ODD_TEXTS

from ridegrid.llm import sharding


def test_longest_first():
    assert sharding.longest_first([3, 9, 4, 5], 2) == [0, 0, 1, 1]
    assert sharding.longest_first([], 3) == []


def test_shards(spark):
    rnd = random.Random(2)
    docs = [(i, "x" * rnd.randrange(400) + str(i)) for i in range(4000)]
    docs += [(5000 + i, "a copy many times") for i in range(300)] + [(9000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs += [(None, "no id"), (None, "no id"), (9000, "repeated id")]
    frame = spark.createDataFrame([(*d, 3, b"x") for d in docs], "doc_id long, text string, shard int, digest binary")
    assigned = sharding.assign_shards(frame, 8)
    assert dict(assigned.dtypes)["slot"] == "bigint"
    found = assigned.collect()
    wanted = sorted((str(i), len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs)
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == wanted
    loads, slots, homes = [0] * 8, {}, {}
    for r in found:
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault((r["size"], r["text_crc32"]), set()).add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads) - min(loads) < 0.01 * sum(loads) / 8


def test_empty_table(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
