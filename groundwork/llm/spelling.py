"""Words that differ by one letter, found with k-d trees over their letter counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import groundwork
from groundwork.llm.texts import in_parts
from groundwork.session import shared_dir, ship_package

# Latin-1 bytes: A to Z become a to z, other letters stay (from 192 on), all else becomes a space.
LATIN_LETTERS = bytes(b if b >= 192 or chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256)).lower()
# Letters share a count if the last five bits of their code points agree; an edit changes no more counts for that.
LETTER_COUNTS = 32
LEAF_WORDS = 16


def letter_runs(text: str | None) -> list[bytes]:
    """All runs of A-Z, a-z and the characters U+00C0 to U+00FF, as Latin-1, with A to Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LATIN_LETTERS).split()


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3, held: int = 500_000) -> DataFrame:
    """``word, n`` for each word of at least ``shortest`` letters that occurs ``fewest`` times in all texts.

    ``docs`` has ``text``; a NULL text has no words. Each task adds up its words
    before the shuffle and hands them on whenever it holds more than ``held``.
    """
    ship_package(docs.sparkSession, groundwork)

    def emit(counts: Counter) -> pa.RecordBatch:
        kept = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= shortest]
        words, numbers = zip(*kept) if kept else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in in_parts(batches):
            for text in batch.column(0).to_pylist():
                counts.update(letter_runs(text))
            if len(counts) > held:
                yield emit(counts)
                counts.clear()
        yield emit(counts)

    found = docs.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


class Split(NamedTuple):
    """Words with at most ``most`` of a letter lie on one side of the tree, the others on the other."""

    letter: int
    most: int
    few: Any
    many: Any


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    folded = points % LETTER_COUNTS
    return np.stack([(folded == k).sum(1) for k in range(LETTER_COUNTS)], 1).astype(np.int32)


def grow(counts: np.ndarray, leaf_words: float, leaf: Callable[[np.ndarray], Any], at: np.ndarray | None = None):
    """A k-d tree over letter counts whose leaves hold at most ``leaf_words`` words, if these differ in a count."""
    at = np.arange(len(counts)) if at is None else at
    if len(at) > leaf_words:
        own = counts[at]
        middle = np.median(own, axis=0).astype(np.int32)
        cuts = np.stack([middle - 1, middle])
        share = np.stack([(own <= c).mean(0) for c in cuts])
        row, letter = np.unravel_index(np.argmin(np.abs(share - 0.5)), share.shape)
        if 0 < share[row, letter] < 1:
            most = int(cuts[row, letter])
            few = own[:, letter] <= most
            return Split(int(letter), most, grow(counts, leaf_words, leaf, at[few]), grow(counts, leaf_words, leaf, at[~few]))
    return leaf(at)


def leaves_in_reach(tree, counts: np.ndarray, added: int, removed: int) -> Iterator[tuple[Any, np.ndarray]]:
    """Each leaf with the queries that get there by ``added`` more and ``removed`` fewer letters at most.

    What a query needs to enter a leaf's box is summed over all letters, and
    branches beyond its allowance are cut off.
    """
    everyone = np.arange(len(counts))
    open_nodes = [(tree, everyone, np.full(len(counts), added), np.full(len(counts), removed), {})]
    while open_nodes:
        node, at, more, fewer, box = open_nodes.pop()
        if not len(at):
            continue
        if not isinstance(node, Split):
            yield node, at
            continue
        have = counts[at, node.letter]
        low, high = box.get(node.letter, (0, np.iinfo(np.int32).max))
        down = fewer + np.maximum(have - high, 0) - np.maximum(have - node.most, 0)
        up = more + np.maximum(low - have, 0) - np.maximum(node.most + 1 - have, 0)
        few, many = down >= 0, up >= 0
        open_nodes.append((node.few, at[few], more[few], down[few], box | {node.letter: (low, node.most)}))
        open_nodes.append((node.many, at[many], up[many], fewer[many], box | {node.letter: (node.most + 1, high)}))


def one_edit_apart(words: list[str], queries: list[str], longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of a query and a word that differ by one replaced or, if ``longer``, one extra letter.

    All ``words`` have one length; the queries are longer by ``longer``, 0 or 1.
    """
    found = [(np.zeros(0, np.int64),) * 2]
    if words and queries:
        points, asked = code_points(words), code_points(queries)
        own, wanted = letter_counts(points), letter_counts(asked)
        tree = grow(own, LEAF_WORDS, lambda at: at)
        for leaf, at in leaves_in_reach(tree, wanted, 1 - longer, 1):
            step = max(1, 100_000 // len(leaf))
            for part in (at[k:k + step] for k in range(0, len(at), step)):
                surplus = np.maximum(wanted[part][:, None] - own[leaf], 0).sum(2)
                q, w = np.nonzero(surplus <= 1)
                q, w = part[q], leaf[w]
                same = _same_order(points, asked, q, w, longer)
                found.append((q[same], w[same]))
    q, w = zip(*found)
    return np.concatenate(q), np.concatenate(w)


def _same_order(points: np.ndarray, asked: np.ndarray, q: np.ndarray, w: np.ndarray, longer: int) -> np.ndarray:
    """Whether the letters of each pair also stand in the same order, but for the one edit."""
    length, same = points.shape[1], np.zeros(len(q), bool)
    step = max(1, 4_000_000 // length)
    for k in range(0, len(q), step):
        word, query = points[w[k:k + step]], asked[q[k:k + step]]
        if longer:
            ahead = np.logical_and.accumulate(word == query[:, :-1], axis=1).sum(1)
            behind = np.logical_and.accumulate((word == query[:, 1:])[:, ::-1], axis=1).sum(1)
            same[k:k + step] = ahead + behind >= length
        else:
            same[k:k + step] = (word != query).sum(1) == 1
    return same


def near_words(words: DataFrame, cell_words: int = 10_000, sample: int = 100_000) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word, near, near_n``.

    ``words`` has distinct ``word`` values and their ``n``. One edit changes the
    letter counts by one letter more and one less at most. Words of each length
    are dealt to cells of about ``cell_words`` by a k-d tree, which is laid out
    from about ``sample`` words; that affects the sizes of the cells, never the
    result. A word also visits the cells within its reach among words of its
    own length and of one letter less. Every cell is searched in a task with a
    finer tree, and the letters' order is compared at last.
    """
    ship_package(words.sparkSession, groundwork)
    total = words.count()
    draw = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) / float(1 << 30)
    drawn: dict[int, list[str]] = {}
    for (word,) in words.where(draw < min(1.0, sample / max(1, total))).select("word").collect():
        drawn.setdefault(len(word), []).append(word)
    trees = {}
    for length, some in drawn.items():
        number = iter(range(len(some)))
        trees[length] = grow(letter_counts(code_points(some)), cell_words * min(1.0, sample / total), lambda at: next(number))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, rows in frame.groupby(frame["word"].str.len()):
                counts = letter_counts(code_points(rows["word"].tolist()))
                for longer, added, removed in ((0, 0, 0), (0, 1, 1), (1, 0, 1)):
                    home = not added + removed
                    for cell, at in leaves_in_reach(trees.get(length - longer, 0), counts, added, removed):
                        yield rows.iloc[at].assign(length=length - longer, cell=cell, longer=longer, home=home)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        own = frame[frame["home"]]
        pairs = []
        for longer in (0, 1):
            asked = frame[~frame["home"] & (frame["longer"] == longer)]
            q, w = one_edit_apart(own["word"].tolist(), asked["word"].tolist(), longer)
            query, word = asked.iloc[q], own.iloc[w]
            ways = ((query, word), (word, query)) if longer else ((query, word),)
            pairs += [pd.DataFrame({"word": a["word"].to_numpy(), "near": b["word"].to_numpy(), "near_n": b["n"].to_numpy()})
                      for a, b in ways]
        return pd.concat(pairs)

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n bigint, length int, cell int, longer int, home boolean")
    return dealt.groupBy("length", "cell").applyInPandas(search, "word string, near string, near_n bigint")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Assign each word the more usual spelling that it is probably a variant of.

    ``words`` has distinct ``word`` values and their number of occurrences
    ``n``. Returns ``word, n, n_near, form, form_n, root``: how many words are
    one inserted, deleted or replaced letter away; the most frequent of them
    (the first in code-point order among equals) if it occurs at least
    ``times`` (2 or more) times as often as the word, else NULL; and the end of
    the chain of such forms, the word itself where there is none.

    Forms grow more frequent along a chain, so chains end, and their number of
    steps is at most the logarithm of the greatest ``n``. Rows without a word are left out.
    """
    shared_dir(words.sparkSession)
    words = words.where("word is not null").select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.order") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")).checkpoint()
    ends = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not ends.where("moved").isEmpty():
        # Every word takes over the end that its own end has found, so steps double each time.
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
    return found.join(ends.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
