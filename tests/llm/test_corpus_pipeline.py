"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_unlabelled_documents_with_letters_stay(spark):
    docs = documents(spark, ["some words", "des mots", "12 !?", "", None])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns


def _prose(k: int, words: int = 80) -> str:
    """Made-up text; different numbers share no passage."""
    return " ".join(f"word{k}x{i * i % 97}" for i in range(words))


def _renumbered(spark, texts, ids):
    docs = documents(spark, texts)
    numbers = F.array(*[F.lit(i).cast("bigint") for i in ids])
    return docs.withColumn("doc_id", F.get(numbers, (F.col("doc_id") - 1).cast("int")))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = map(_prose, range(4))
    #       a group of copies, an id used for two texts, rows without ids, one row repeated as a whole
    texts = [a, a, a, b, c, c, d, d, None, ""]
    docs = _renumbered(spark, texts, [5, 3, None, 5, None, None, 9, 9, 1, 2])
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, a), (5, b), (0, c), (9, d), (1, None)], key=str)
    assert corpus_pipeline.one_of_each(spark, docs.limit(0), "").count() == 0


def test_rows_with_benchmark_passages_go_whatever_their_ids(spark, tmp_path):
    item = _prose(7, 30)
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = f"{_prose(1)} {' '.join(item.split()[5:16])} {_prose(2)}"
    docs = _renumbered(spark, [leaked, _prose(3), leaked, _prose(4), None], [None, None, 6, 6, 7])
    kept = corpus_pipeline.unseen_benchmark(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str) == sorted(
        [(0, _prose(3)), (6, _prose(4)), (7, None)], key=str)


def test_all_stages_in_turn(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item = _prose(7, 30)
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [_prose(1), _prose(1), f"{_prose(2)} {item}", _prose(3), "12 34", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 4}
