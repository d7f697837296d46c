"""Ranked search against a direct computation over all pairs."""

from __future__ import annotations

import math
import random
import re

from groundwork.llm import search
from tests.llm.rows import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _expected(texts, items, k):
    docs = [_terms(t) for t in texts]
    n, total = sum(map(bool, docs)), sum(map(len, docs))
    rows = set()
    for item_id, text in items.items():
        scored = []
        for doc_id, own in enumerate(docs, 1):
            score = 0
            for t in _terms(text):
                tf, df = own.count(t), sum(t in d for d in docs)
                if tf:
                    m = 25 + 75 * len(own) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)}
    return rows


def test_best_documents_equal_direct_scores(spark):
    r = random.Random(3)
    vocabulary = [f"w{n}" for n in range(30)] + ["Éa", "éa", "ÜBER", "x y", "日本", "A-b", "7"]
    texts = [" ".join(r.choices(vocabulary, k=r.randrange(40))) for _ in range(80)]
    texts += texts[:30] + [None, "", " .,! ", "w1 " * 50_000, "w2;W2,w2"]
    items = {k: " ".join(r.choices(vocabulary, k=r.randrange(1, 9))) for k in range(12)} | {20: None, 21: "?", 22: "absent", 23: "W1 w1"}
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    want = _expected(texts, items, 5)
    for postings in (1_000_000, 10):  # one index, and many blocks of items
        got = search.top_documents(documents(spark, texts), bench.union(bench), k=5, postings=postings).collect()
        assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_search_without_documents_or_items(spark):
    docs, none = documents(spark, ["a b", None]), spark.createDataFrame([], "item_id string, text string")
    assert search.top_documents(docs, none).count() == 0
    some = spark.createDataFrame([("i", "a"), (None, "b")], "item_id string, text string")
    assert search.top_documents(docs.limit(0), some).count() == 0
    assert {(r.item_id, r.rank, r.doc_id) for r in search.top_documents(docs, some).collect()} == {("i", 1, 1), (None, 1, 1)}


def test_documents_without_id_come_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "a"), (9, "a"), (4, "a"), (4, "a"), (1, "b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert [r.doc_id for r in search.top_documents(docs, items, k=4).orderBy("rank").collect()] == [4, 4, 9, None]
    assert [r.doc_id for r in search.top_documents(docs, items, k=2).orderBy("rank").collect()] == [4, 4]
