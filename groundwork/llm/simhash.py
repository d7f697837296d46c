"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search."""

from __future__ import annotations

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.llm.texts import per_text
from groundwork.operators.graph import connected_components
from groundwork.session import shared_dir

BITS = 64
SPACES = str.maketrans("\t\n\v\f\r", "     ")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """Bit i is set if more than half of the shingles' XXH64 hashes have it; 0 without words.

    ASCII letters are lower-cased; words are what ASCII white space separates.
    A text of fewer words than ``shingle`` is one shingle.
    """
    words = [w for w in (text or "").translate(LOWER).translate(SPACES).split(" ") if w]
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [" ".join(words)]
    else:
        parts = map(" ".join, zip(*(words[k:] for k in range(shingle))))
    hashed = b"".join(xxhash.xxh64_digest(p, seed) for p in parts)
    total = len(hashed) // 8
    count = np.zeros(BITS, np.int64)
    for k in range(0, len(hashed), 1 << 19):
        block = np.frombuffer(hashed[k:k + (1 << 19)], np.uint8).reshape(-1, 8)
        count += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > total).tobytes(), "big")


class Part(NamedTuple):
    """A group of bit positions and the number of bits in which two fingerprints may differ there."""

    bits: list[int]
    distance: int


def allocate(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Choose bit groups and their distances for ``total`` fingerprints of which ``sample`` is a part.

    If the groups' distances add up to ``distance - groups + 1``, two
    fingerprints within ``distance`` bits agree with at least one of them (-1:
    the group is never probed). For each number of groups, bits are dealt so
    that correlated ones share a group, and a dynamic programme spreads the
    distances at the least estimated cost: signatures written plus candidate
    pairs met, as the sample predicts them for all ``total`` fingerprints.
    """
    sample, total = (sample if len(sample) else np.zeros(1, np.uint64)), max(1, total)
    on = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float64)
    centred = on - on.mean(0)
    spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    best: tuple[float, list[Part]] = (np.inf, [])
    for groups in range(1, distance + 2):
        parts = _deal(alike, groups)
        budget = distance - groups + 1
        costs: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in parts:
            following: dict[int, tuple[float, list[Part]]] = {}
            for spent, (cost, chosen) in costs.items():
                for allowed in range(-1, budget + groups):
                    more = cost + _cost(sample, total, bits, allowed)
                    if more < following.get(spent + allowed, (np.inf,))[0]:
                        following[spent + allowed] = more, [*chosen, Part(bits, allowed)]
            costs = following
        if budget in costs and costs[budget][0] < best[0]:
            best = costs[budget]
    return [p for p in best[1] if p.distance >= 0]


def _deal(alike: np.ndarray, groups: int) -> list[list[int]]:
    """Equal groups of bits, each grown by the free bit most correlated with those it has."""
    free, parts = set(range(BITS)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        part = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: (alike[b, part].sum(), -b)))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _cost(sample: np.ndarray, total: int, bits: list[int], allowed: int) -> float:
    if allowed < 0:
        return 0.0
    signatures = comb(len(bits), allowed) if allowed <= len(bits) else np.inf
    if signatures > 50_000:
        return np.inf
    mask = np.uint64(sum(1 << b for b in bits))
    if len(sample) < 2:
        return float(signatures * total)
    if allowed == 0:
        n = np.unique(sample & mask, return_counts=True)[1].astype(float)
        met = (n * (n - 1)).sum()
    else:
        few = sample[:1000]
        met = (np.bitwise_count((few[:, None] ^ few) & mask) <= allowed).sum() - len(few)
        met *= (len(sample) / len(few)) ** 2
    floor = len(sample) ** 2 * sum(comb(len(bits), k) for k in range(allowed + 1)) / 2.0 ** len(bits)
    pairs = max(met, floor) * (total / len(sample)) ** 2 / 2
    return float(signatures * total + 0.05 * pairs)


def _compare(key: np.ndarray, prints: np.ndarray, block: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one key that lie within ``distance``, at most one per fingerprint.

    Rows are compared with those 1, 2, 3, ... places further on in the order of
    keys, all keys at once. Found links are merged at once, so that a dense
    group leaves a tree, not all its pairs. In a key that is cut into two
    blocks, only rows of different blocks are compared.
    """
    order = np.lexsort((prints, key))
    key, prints, block = key[order], prints[order], block[order]
    root, at, step = np.arange(len(key)), np.arange(len(key) - 1), 1
    while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= distance
        near &= (block[at] != block[at + step]) | (block[at] == 2)
        a, b = at[near], at[near] + step
        while len(a):
            a, b = root[a], root[b]
            a, b = np.minimum(a, b), np.maximum(a, b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(root, b, a)
            while (root[root] != root).any():
                root = root[root]
        step += 1
    joined = root != np.arange(len(root))
    return prints[joined], prints[root[joined]]


def link(prints: DataFrame, distance: int, sample_size: int = 20_000, block_rows: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Not every close pair is returned, but each is connected through the links.

    Every fingerprint writes one signature per way to blank out a group's
    allowed number of bits; two fingerprints within a group's distance share
    one. Keys with more than ``block_rows`` fingerprints are cut into blocks
    that meet pairwise in tasks of their own, so no task holds an unbounded
    key and no pair is missed. The bit groups come from a sample of
    ``sample_size`` fingerprints; it affects the cost, never the result.
    """
    total = prints.count()
    draw = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) / float(1 << 30)
    sample = [r[0] for r in prints.where(draw < min(1.0, sample_size / max(1, total))).collect()]
    parts = allocate(np.sort(np.array(sample, np.int64)).view(np.uint64), total, distance)
    masks = [(g, sum(1 << b for b in part.bits) & ~sum(1 << b for b in blank))
             for g, part in enumerate(parts) for blank in combinations(part.bits, part.distance)]

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(m))))
                     for k, (_, m) in enumerate(masks)])
    signatures = prints.select("fingerprint", F.explode(keys).alias("key"))
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    crowded = (signatures.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select("key", blocks.alias("blocks")))
    shared = signatures.join(crowded, "key")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = shared.withColumn("own", own).withColumn("other", other)
    low, high = F.least("own", "other"), F.greatest("own", "other")
    met = met.select(
        "fingerprint", F.xxhash64("key", low, high).alias("cell"),
        F.when(low == high, 2).when(F.col("own") == low, 0).otherwise(1).alias("block"))
    # Many small keys share a task's group; a large key's cells are spread over the groups.
    groups = max(1, -(-total * len(masks) // 50_000))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _compare(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64),
                        rows["block"].to_numpy(), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return met.groupBy(F.pmod("cell", F.lit(groups)).alias("g")).applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    ``docs`` has ``doc_id, text``. Returns for every row its ``doc_id``, its
    ``fingerprint`` as 16 hexadecimal digits and ``component_id``, the smallest
    ``doc_id`` of its group. Equal fingerprints are reduced to one before the
    search, so the size of a group of copies does not matter.

    NULL, empty and blank texts have fingerprint zero and are linked like any
    other. Rows with a NULL id keep their group, but never name it; a group
    with NULL ids only has a NULL ``component_id``.
    """
    shared_dir(docs.sparkSession)

    def start():
        return lambda text: (int(np.uint64(fingerprint(text, shingle)).astype(np.int64)),)

    marked = per_text(docs, "fingerprint bigint", start).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(link(distinct.select("fingerprint"), distance))
    named = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                     .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
