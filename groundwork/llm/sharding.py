"""Shards of nearly equal bytes, cut along the order of a key at sampled splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from groundwork.session import shared_dir

MOST_RANGES = 16_384
SAMPLES_PER_RANGE = 8


def _splitters(keys: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Boundaries that cut the keys into about ``ranges`` ranges of equal size, from a sample weighted by size."""
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("key", "tie"), F.lit(1 << 30)) / float(1 << 30)
    # A record that is always drawn counts for all its bytes. Equal keys come to the driver as one row.
    weight = F.sum(F.greatest(chance, F.lit(1.0))).alias("weight")
    sample = keys.where(draw < chance).groupBy("key").agg(weight).toPandas().sort_values("key")
    if sample.empty:
        return np.zeros(0, np.int64)
    reached = sample["weight"].cumsum().to_numpy()
    cuts = np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges)
    return np.unique(sample["key"].to_numpy()[cuts])


def _piece(splitters: np.ndarray, parts: np.ndarray) -> Column:
    """The number of a record's piece: its key lies in a range, and its tie chooses one of the range's parts."""
    first = np.concatenate([[0], np.cumsum(parts)])

    @F.pandas_udf("bigint")
    def piece(key: pd.Series, tie: pd.Series) -> pd.Series:
        at = np.searchsorted(splitters, key.to_numpy())
        return pd.Series(first[at] + tie.to_numpy() % parts[at])

    return piece("key", "tie")


def _entry(values: np.ndarray, at: Column) -> Column:
    @F.pandas_udf("bigint")
    def entry(at: pd.Series) -> pd.Series:
        return pd.Series(values[at.to_numpy()])

    return entry(at)


def _sums(keys: DataFrame, piece: Column, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and records of each of ``n`` pieces."""
    found = keys.groupBy(piece.alias("piece")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).toPandas()
    size, rows = np.zeros(n, np.int64), np.zeros(n, np.int64)
    size[found["piece"]], rows[found["piece"]] = found["size"], found["rows"]
    return size, rows


def write(docs: DataFrame, folder: str, shards: int, key: str | None = None,
          pieces_per_shard: int = 256, load_bytes: int = 64 << 20) -> DataFrame:
    """Write every row of ``docs`` to one of ``shards`` folders of nearly equal bytes, and return them as a table.

    ``docs`` has ``doc_id, text`` and any other columns. Returns ``shard`` (from
    0), ``slot`` (the place in the shard, from 0 without gaps) and ``record``,
    the whole row. A row's size is its text's UTF-8 bytes plus 1; a NULL text has none.

    Rows are dealt by ranges of the column ``key``, a whole number (NULL counts
    as 0); without one by a hash of the text, so that copies lie together and
    the order is otherwise random. A sample of keys weighted by size gives the boundaries. The exact
    size of each range follows from all rows, and a range that is overfull, say
    because a third of all texts are equal, is subdivided by a hash of the id.
    Whole pieces then fill the shards in order. A shard misses its share by no
    more than a piece at each end, that is by less than a hundredth plus one document.

    The same rows give the same shards on any cluster. ``docs`` is read twice.
    Rows that repeat both key and id can't be told apart and share a piece.
    """
    shared_dir(docs.sparkSession)
    key = F.xxhash64("text") if key is None else F.coalesce(F.col(key).cast("bigint"), F.lit(0))
    rows = docs.select(
        F.struct(*docs.columns).alias("record"), key.alias("key"),
        F.xxhash64("doc_id", F.lit(1)).bitwiseAND(F.lit((1 << 62) - 1)).alias("tie"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("bigint").alias("size"))
    keys = rows.select("key", "tie", "size").checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = max(1, min(load_bytes, total // (shards * pieces_per_shard)))

    splitters = _splitters(keys, max(1, total), int(min(MOST_RANGES, -(-total // share) or 1)))
    whole = np.ones(len(splitters) + 1, np.int64)
    in_range, _ = _sums(keys, _piece(splitters, whole), len(whole))
    parts = np.maximum(1, -(-in_range // (2 * share)))
    size, count = _sums(keys, _piece(splitters, parts), int(parts.sum()))

    # A piece belongs where its middle lies. Each shard is written by as many tasks as its bytes need.
    middle = (np.cumsum(size) - size / 2) / max(1, total) * shards
    tasks = int(-(-total // (shards * load_bytes)) or 1)
    load = np.minimum((middle * tasks).astype(np.int64), shards * tasks - 1)
    in_load = np.bincount(load, count, shards * tasks).astype(np.int64).reshape(shards, tasks)
    before = (np.cumsum(in_load, axis=1) - in_load).reshape(-1)

    placed = (rows.withColumn("load", _entry(load, _piece(splitters, parts)).cast("int"))
                  .withColumn("before", _entry(before, F.col("load")))
                  .withColumn("shard", F.floor(F.col("load") / tasks).cast("int")))
    order = Window.partitionBy("shard", "load").orderBy("key", "tie")
    (placed.repartitionById(shards * tasks, "load")
           .select("shard", (F.col("before") + F.row_number().over(order) - 1).alias("slot"), "record")
           .write.partitionBy("shard").parquet(folder))
    schema = StructType([StructField("slot", LongType()), rows.schema["record"], StructField("shard", IntegerType())])
    return docs.sparkSession.read.schema(schema).parquet(folder).select("shard", "slot", "record")
