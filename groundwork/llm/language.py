"""Language identification with Bloom filters whose slots hold one bit per language."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundwork.llm.texts import grams, letters, per_text, thinned

# ISO 639 codes: no language can be told from the text; the text has one that is not known.
UNDETERMINED, UNKNOWN = "und", "mis"
GRAM = 3


class LanguageFilters(NamedTuple):
    """``slots[i]`` has bit ``l`` set if a gram of language ``names[l]`` hashes to slot ``i``."""

    names: list[str]
    slots: np.ndarray
    hashes: int


def _hashed(text: str) -> np.ndarray:
    points = letters(text)
    _, found = next(grams(points, GRAM, GRAM))
    return found[points[1:-1] != 32]


def _slots_of(hashed: np.ndarray, size: int, hashes: int) -> np.ndarray:
    """Shape (hashes, grams): each gram's slots by double hashing."""
    low, high = hashed & np.uint64(0xFFFFFFFF), (hashed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(k) * high) & np.uint64(size - 1) for k in range(hashes)])


def fit(samples: DataFrame, texts_per_language: int = 2000, grams_per_language: int = 3000,
        slots: int = 1 << 17, hashes: int = 2) -> LanguageFilters:
    """Fill the filters with the typical letter trigrams of each language.

    A trigram is typical of every language in which it takes a larger share
    of all trigrams than on average over the languages.

    ``samples`` has ``doc_id, text, lang``; rows with a NULL among them are
    left out. About ``texts_per_language`` texts of each language are read
    (chosen by a hash of the id) and the ``grams_per_language`` most frequent
    typical trigrams kept, so the filters have a fixed size whatever the number
    of samples. ``slots`` is a power of two. Without samples no language is known.
    """
    known = samples.select("doc_id", "text", "lang").dropna()
    chosen, sizes = thinned(known, "lang", texts_per_language, seed=8)

    def count(batches):
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(_hashed(text))
            for lang, found in by_language.items():
                values, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)),
                     pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counted = (chosen.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("lang"))
    typical = (counted.withColumn("share", F.col("n") / total)
                      .withColumn("usual", F.sum("share").over(Window.partitionBy("gram")) / len(sizes))
                      .where((F.col("share") > F.col("usual")) | (F.lit(len(sizes) == 1))))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = typical.withColumn("place", place).where(F.col("place") <= grams_per_language).collect()
    names = sorted({r.lang for r in kept})
    filled = np.zeros((slots, max(1, -(-len(names) // 8))), np.uint8)
    for bit, name in enumerate(names):
        of = np.array([r.gram for r in kept if r.lang == name], np.int64).view(np.uint64)
        filled[_slots_of(of, slots, hashes).ravel(), bit // 8] |= np.uint8(1 << bit % 8)
    return LanguageFilters(names, filled, hashes)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    One lookup per trigram gives all languages that contain it: the slots of
    its hashes joined by AND. The bits are counted per language over the whole
    text, and each count is corrected for the share of unknown trigrams that
    the language's filter would let through. The highest corrected share wins,
    the first name in a tie; ``score`` is its part of the sum of all shares.

    NULL texts and texts without a letter are ``und`` with score 0. Filters that
    know no language give ``mis`` with score 0 for all other texts. If no
    trigram is known to any language, the first language is given with score 0.
    Rows with equal ids are judged each on its own.
    """
    names, slots, hashes = filters
    fill = np.unpackbits(slots, axis=1, bitorder="little").mean(0)[:len(names)] ** hashes

    def start():
        def of(text):
            points = letters(text or "")
            if (points == 32).all():
                return UNDETERMINED, 0.0
            if not names:
                return UNKNOWN, 0.0
            places = _slots_of(_hashed(text), len(slots), hashes)
            held = slots[places[0]]
            for other in places[1:]:
                held = held & slots[other]
            hits = np.array([np.count_nonzero(held[:, l // 8] & (1 << l % 8)) for l in range(len(names))])
            share = np.clip((hits / max(1, len(held)) - fill) / (1 - fill), 0, 1)
            best = int(share.argmax())
            return names[best], float(share[best] / share.sum()) if share[best] > 0 else 0.0
        return of

    return per_text(docs, "lang_pred string, score double", start)
