"""Running a function of one text over a column of texts, and hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import groundwork
from groundwork.session import ship_package

GRAM_BASE = np.uint64(0x9E3779B97F4A7C15)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts at a time are Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def per_text(docs: DataFrame, fields: str, start: Callable[[], Callable[[str | None], tuple]],
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, then the fields that a function makes of its text.

    ``fields`` is a DDL string. ``start`` is called once per task and returns
    the function, so that a task loads a model only once. Rows arrive in Arrow
    batches and leave in the same order; nothing is shuffled. Other columns of
    ``docs`` are neither read nor returned.
    """
    ship_package(docs.sparkSession, groundwork)
    added = StructType.fromDDL(fields)
    schema = StructType([docs.schema[key], *added.fields])
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = start()
        for batch in in_parts(batches):
            made = zip(*[of(t) for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(made, types)]], schema.names)

    return docs.select(key, text).mapInArrow(work, schema)


@cache
def _letter_table() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x323B0)], np.uint32)


def letters(text: str) -> np.ndarray:
    """Lower-cased code points of a text between two spaces; what is no letter becomes a space."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    table = _letter_table()
    return table[np.minimum(points, len(table) - 1)]


def grams(points: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length from ``shortest`` to ``longest``, the 64-bit hashes of all n-grams in order."""
    wide = points.astype(np.uint64)
    rolled = wide
    for n in range(1, longest + 1):
        if n > 1:
            rolled = rolled[:-1] * GRAM_BASE + wide[n - 1:]
        if n >= shortest:
            mixed = (rolled ^ (rolled >> np.uint64(29))) * GRAM_BASE
            yield n, mixed ^ (mixed >> np.uint64(32))


def thinned(rows: DataFrame, label: str, about: int, seed: int) -> tuple[DataFrame, dict]:
    """About so many rows of each label, chosen by a hash of ``doc_id``, and the labels' full counts.

    A label with fewer rows keeps them all. The choice is the same in every run.
    """
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for value, n in sizes.items():
        wanted = wanted | ((F.col(label) == value) & (draw < min(1.0, about / n)))
    return rows.where(wanted), sizes
