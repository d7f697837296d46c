"""Ranked lexical search turned round: the queries are indexed, and the documents stream past them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import groundwork
from groundwork.llm.texts import in_parts
from groundwork.session import ship_package

# A to Z become a to z, other ASCII characters than digits and letters become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order: runs of ASCII digits and letters and of all characters beyond ASCII.

    Only A to Z are lower-cased. NULL has no terms.
    """
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Index:
    """Which items hold a term, and how often; terms and items are numbered in order of arrival."""

    def __init__(self) -> None:
        self.items: list = []
        self.number: dict[bytes, int] = {}
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.size = 0

    def add(self, item_id, texts: list[str]) -> None:
        for term, times in Counter(t for text in texts for t in terms(text)).items():
            self.postings[self.number.setdefault(term, len(self.number))].append((len(self.items), times))
            self.size += 1
        self.items.append(item_id)


def _blocks(items: DataFrame, postings: int) -> Iterator[Index]:
    """Indexes over all items, each closed once it has so many postings."""
    index = Index()
    for row in items.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts")).toLocalIterator():
        index.add(row["item_id"], row["texts"])
        if index.size >= postings:
            yield index
            index = Index()
    if index.size:
        yield index


def _corpus_counts(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and how many documents hold each indexed term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, filled, total = Counter(), 0, 0
        for batch in in_parts(batches):
            for text in batch.column(0).to_pylist():
                found = terms(text)
                filled += bool(found)
                total += len(found)
                holders.update(number.keys() & set(found))
        keys = [-2, -1, *[number[t] for t in holders]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array([filled, total, *holders.values()], pa.int64())], ["key", "n"])

    sums = docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    found = {r["key"]: r["n"] for r in sums.collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(k, 0) for k in range(len(number))], np.int64)


def _search(docs: DataFrame, index: Index, k: int, b: int) -> DataFrame:
    """Each task's best ``k`` documents for every item of one index."""
    filled, total, holders = _corpus_counts(docs, index.number)
    number, n_items = index.number, len(index.items)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    postings = [np.array(index.postings[t], np.int64).T for t in range(len(number))]

    def scores(found: list[bytes]) -> np.ndarray:
        result = np.zeros(n_items, np.int64)
        counts = Counter(filter(None.__ne__, map(number.get, found)))
        if counts:
            held, times = np.fromiter(counts.keys(), np.int64), np.fromiter(counts.values(), np.int64)
            length = 100 - b + b * len(found) * filled // total
            gain = weight[held] * (1_000_000_000 * times // (1000 * times + 8 * length))
            lists = [postings[t] for t in held]
            item, repeats = np.concatenate(lists, axis=1)
            np.add.at(result, item, repeats * np.repeat(gain, [p.shape[1] for p in lists]))
        return result

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple]] = [[] for _ in range(n_items)]
        floor = np.ones(n_items, np.int64)
        for batch in in_parts(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                score = scores(terms(text))
                for item in np.flatnonzero(score >= floor):
                    # The heap's first entry is the one to give way: the lowest score, then the greatest id.
                    entry = int(score[item]), -math.inf if doc_id is None else -doc_id
                    heap = heaps[item]
                    if len(heap) < k:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heapreplace(heap, entry)
                    if len(heap) == k:
                        floor[item] = heap[0][0]
        rows = [(i, None if late == -math.inf else -late, s) for i, heap in enumerate(heaps) for s, late in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(best, "item bigint, doc_id bigint, score bigint")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10, b: int = 75, postings: int = 1_000_000) -> DataFrame:
    """The ``k`` documents that match each item best.

    ``docs`` has ``doc_id, text`` with whole-numbered ids, ``items`` has
    ``item_id, text``; other columns are ignored. Returns ``item_id, rank,
    doc_id, score``, ranked from 1 by descending score, then ascending id.

    The score is BM25 in whole numbers: a term's weight falls with the number
    of documents that hold it, its gain levels off with its occurrences in the
    document, and ``b`` percent of that depend on the document's length.

    An inverted index over the items goes to every task. A task reads its
    documents once and keeps a heap of ``k`` entries per item, so memory does
    not grow with the documents; the heaps are merged at the end. Items beyond
    one index of about ``postings`` entries form further blocks, each of which
    meets all documents.

    Documents without terms (NULL, empty or without letters and digits) and
    items without terms match nothing. Every row of ``docs`` counts as a
    document, so repeated rows take ranks of their own; one without an id comes
    last among equals. Rows that share an ``item_id`` are one item with the
    terms of all its different texts.
    """
    spark = docs.sparkSession
    ship_package(spark, groundwork)
    id_type = items.schema["item_id"].dataType
    parts = []
    for index in _blocks(items, postings):
        names = spark.createDataFrame(list(enumerate(index.items)), f"item bigint, item_id {id_type.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search(docs, index, k, b).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        parts.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not parts:
        nothing = spark.createDataFrame([], "rank int, doc_id bigint, score bigint")
        return nothing.select(F.lit(None).cast(id_type).alias("item_id"), "rank", "doc_id", "score")
    return reduce(DataFrame.unionAll, parts)
