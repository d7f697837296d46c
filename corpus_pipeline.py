"""From crawled documents to training sequences: five stages, each a table of its own.

``run(spark, tables_dir)`` applies ``STAGES`` to ``documents``. Each stage
takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet before the next stage reads it, so a failed run can go on from the last
finished stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm import contamination, language, packing, secret_scan, simhash
from groundwork.llm.jobs import END_TOKEN
from groundwork.session import fresh_subdir, shared_dir
from groundwork.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: NULL texts and texts without a letter.

    Where no document has a ``lang`` to learn from, those with a letter stay too.
    """
    filters = language.fit(docs)
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    kept = language.identify(rows, filters).where(F.col("lang_pred") != language.UNDETERMINED)
    return kept.select("doc_id.*")


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which only rows equal in every column share; rows without an id come last in its order."""
    return docs.withColumn("row_key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id.

    Rows are judged one by one, also where ids repeat. A row without an id
    stays only if its whole group has none. Of rows equal in every column one
    stays. NULL and empty texts are near-duplicates of each other.
    """
    rows = _with_row_key(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), shingle=3, distance=3)
    # Most rows are alone in their group; only the others are listed.
    listed = (groups.groupBy(F.col("doc_id").alias("row_key"))
                    .agg(F.count(F.lit(1)).alias("n"), F.first(F.col("doc_id") == F.col("component_id")).alias("stays"))
                    .where("n > 1 or not stays").checkpoint())
    alone = rows.join(listed, "row_key", "left_anti")
    repeated = rows.join(listed.where("stays"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return alone.unionByName(repeated).select(docs.columns)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage of ten words with a benchmark item.

    Each row is judged by its own text, also where ids are NULL or repeat. NULL texts stay.
    """
    shared_dir(spark)
    rows = _with_row_key(docs)
    overlap = contamination.overlap(rows.select(F.col("row_key").alias("doc_id"), "text"),
                                    read_table(spark, tables_dir, "benchmark"))
    # Written first: a filter on the verdict would otherwise compare the passages several times.
    shared = overlap.select(F.col("doc_id").alias("row_key"), "contaminated").checkpoint()
    return rows.join(shared.where("contaminated"), "row_key", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a placeholder; all rows stay, NULL texts and repeated rows too."""
    return secret_scan.redact(docs, secret_scan.train(secret_scan.samples(docs)))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 4096 tokens; a NULL text is packed like an empty one."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_TOKEN)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", unseen_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        folder = f"{fresh_subdir(spark, name)}/docs"
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, tables_dir)
