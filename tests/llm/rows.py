"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

# Columns that clash with the operators' own names are ignored or passed through.
SCHEMA = "doc_id bigint, text string, lang string, score double, found string, key string, n bigint"


def documents(spark, texts, langs=None):
    """A table of these texts, numbered from 1; two partitions."""
    langs = langs or [None] * len(texts)
    rows = [(i + 1, t, lang, 0.5, "x", "y", 7) for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}
