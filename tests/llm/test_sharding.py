"""Shards hold every row once, in gapless slots and nearly equal bytes."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from groundwork.llm import sharding
from tests.llm.rows import documents


def _write(docs, tmp_path, **options):
    rows = sharding.write(docs, f"{tmp_path}/shards", **options).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def _size(text):
    return len((text or "").encode()) + 1


def test_shards_are_even_although_a_third_of_the_texts_are_equal(spark, tmp_path):
    r = random.Random(4)
    texts = ["copy " * 60 if k % 3 == 0 else "é" * r.randrange(500) + str(k // 2) for k in range(6000)]
    docs = documents(spark, texts)
    rows = _write(docs, tmp_path, shards=7)
    assert Counter(tuple(r.record) for r in rows) == Counter(map(tuple, docs.collect()))
    held = Counter()
    for r in rows:
        held[r.shard] += _size(r.record.text)
    share = sum(held.values()) / 7
    assert len(held) == 7 and all(abs(h - share) < 0.01 * share + 1001 for h in held.values())
    places = {}
    for r in rows:
        places.setdefault(r.record.text, set()).add(r.shard)
    assert sum(len(p) > 1 for t, p in places.items() if not t.startswith("copy")) <= 6


def test_large_shards_are_written_in_several_loads(spark, tmp_path):
    texts = [f"{k} " * 50 for k in range(2000)]
    rows = _write(documents(spark, texts), tmp_path, shards=3, load_bytes=10_000)
    assert len(rows) == 2000 and {r.shard for r in rows} == {0, 1, 2}


def test_odd_rows(spark, tmp_path):
    texts = [None, "", "", None, "a" * 1_000_000, "b"]
    docs = documents(spark, texts).union(documents(spark, ["b"]).selectExpr("null", "text", "lang", "score", "found", "key", "n"))
    rows = _write(docs, tmp_path, shards=2)
    assert len(rows) == 7
    empty = sharding.write(docs.limit(0), f"{tmp_path}/none", shards=2)
    assert empty.count() == 0 and empty.columns == ["shard", "slot", "record"]


def test_the_callers_key_orders_the_shards(spark, tmp_path):
    docs = documents(spark, ["same"] * 1000).withColumn("n", -F.col("doc_id"))
    rows = sorted(_write(docs, tmp_path, shards=4, key="n"), key=lambda r: (r.shard, r.slot))
    assert [r.record.doc_id for r in rows] == list(range(1000, 0, -1))
