"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm import (contamination, language, packing, personal_data, quality_rules, search, secret_scan, sharding,
                            simhash, toxicity, url_rules, web_archive)
from groundwork.session import fresh_subdir
from groundwork.sources.tables import read_table

FOLDS = 5
SITE_RULES = (
    url_rules.site_rule("allow", "org"), url_rules.site_rule("block", "example.org", "/es/"),
    url_rules.site_rule("block", "example.org", "/en/1"), url_rules.site_rule("allow", "com", "/fr/"),
    url_rules.site_rule("block", "com", "/de/"),
)
END_TOKEN = 2


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of their id, never takes part in learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from the labelled rest of the corpus."""
    docs = read_table(spark, root, "documents")
    filters = language.fit(docs.where(~_held_out()))
    return language.identify(docs, filters).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~_held_out()).select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=3)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their URL: site rules first, then rules against spam words."""
    return url_rules.judge(read_table(spark, root, "pages"), [*SITE_RULES, *url_rules.SPAM_RULES])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC files with an index, and read all records back through it."""
    folder = fresh_subdir(spark, "archive")
    web_archive.write(read_table(spark, root, "pages"), folder).write.parquet(f"{folder}/index")
    back = web_archive.read(spark.read.parquet(f"{folder}/index"), folder)
    return back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, root, "documents"), tokenizer, END_TOKEN)


def _digest(found: DataFrame, kinds: tuple[str, ...], plain: str) -> DataFrame:
    """Counts per kind and a digest of the spans of fixed patterns, and all spans as text."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s[plain])
    return found.withColumn("base", base).select(
        "doc_id", *[count(k) for k in kinds],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds mail and IP addresses, card and phone numbers."""
    return _digest(personal_data.find(read_table(spark, root, "documents")), personal_data.KINDS, "plain")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether it passes the quality rules."""
    return quality_rules.judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds assigned secrets, access keys, long hexadecimal or random strings."""
    docs = read_table(spark, root, "documents")
    model = secret_scan.train(secret_scan.samples(docs))
    return _digest(secret_scan.find(docs, model), secret_scan.KINDS, "plain")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which words of each document also stand in a benchmark item, ten in a row."""
    return contamination.overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to eight shards of nearly equal bytes, and list where each one stands."""
    shards = sharding.write(read_table(spark, root, "documents"), f"{fresh_subdir(spark, 'shards')}/docs", shards=8)
    text = F.coalesce("record.text", F.lit(""))
    return shards.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search.top_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
