"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from groundwork.llm import spelling
from tests.llm.rows import documents


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


def test_variants_equal_comparison_of_all_pairs(spark):
    r = random.Random(2)
    counts = {}
    for _ in range(150):
        word = "".join(r.choices("abcdeéÿ", k=r.randrange(5, 9)))
        for _ in range(r.randrange(1, 12)):
            counts[word] = r.choice((1, 2, 3, 4, 8, 16, 40, 100))
            at = r.randrange(len(word))
            word = word[:at] + r.choice(("", "a", "bc", "é")) + word[at + r.randrange(2):]
    counts |= {"x" * 3000: 5, "x" * 3001: 50, "x" * 2999 + "y": 7, "日本語日本": 1, "日本語日木": 2}
    counts.pop("", None)
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n bigint").repartition(3)
    got = spelling.group_variants(words.withColumn("near", words.n)).collect()
    assert len(got) == len(counts) and {tuple(row) for row in got} == _expected(counts)


def test_pairs_across_cells(spark):
    r = random.Random(9)
    words = {"".join(r.choices("abcd", k=r.choice((5, 6)))) for _ in range(900)}
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    want = {(a, b) for a in words for b in words if _near(a, b)}
    for sample in (100_000, 200):
        got = spelling.near_words(df, cell_words=40, sample=sample).collect()
        assert len(got) == len(want) and {(p.word, p.near) for p in got} == want


def test_word_counts(spark):
    texts = ["Straße STRASSE, straße×x Ünder", None, "", "abc défgh_défgh1DéFGH", "日本abcde日本 ABCDE", "q" * 200_000]
    want = Counter()
    for text in texts * 2:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        want.update("".join(c.lower() if c < "\x80" else c for c in run) for run in runs)
    for held in (500_000, 1):
        got = spelling.word_counts(documents(spark, texts * 2), shortest=4, fewest=3, held=held).collect()
        assert {(g.word, g.n) for g in got} == {(w, n) for w, n in want.items() if len(w) >= 4 and n >= 3}
    assert spelling.group_variants(spelling.word_counts(documents(spark, [None]))).count() == 0
