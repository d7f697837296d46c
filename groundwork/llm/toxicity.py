"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.llm.texts import grams, letters, per_text, thinned

SHORTEST, LONGEST, BITS = 3, 8, 20
# Long texts are scored in passages of so many characters, each of which starts within the one before.
PASSAGE, SHARED = 4000, 500


class ToxicityModel(NamedTuple):
    """``weights`` has one entry per hashed n-gram; a text's log-odds are ``bias`` plus those of its n-grams."""

    weights: np.ndarray
    bias: float


def _slots(points: np.ndarray) -> np.ndarray:
    """The hashed n-grams of 3 to 8 characters within a word and the spaces around it, with repeats."""
    gap = np.concatenate([[0], np.cumsum(points == 32)])
    found = [np.zeros(0, np.uint64)]
    for n, hashed in grams(points, SHORTEST, LONGEST):
        if len(hashed):
            inside = gap[n - 1:-1] - gap[1:len(gap) - n + 1] == 0
            found.append(hashed[inside] >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int32)


def features(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a text, sorted."""
    seen = np.zeros(1 << BITS, bool)
    seen[_slots(letters(text or ""))] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit(samples: DataFrame, per_class: int = 2000, least_texts: int = 10, penalty: float = 1.0,
        steps: int = 40) -> ToxicityModel:
    """Learn from labelled texts: ``samples`` has ``doc_id, text, toxic`` (0 or 1).

    About ``per_class`` texts of each class are read, chosen by a hash of the
    id, which bounds what reaches the driver; a smaller class is read whole.
    Each n-gram's presence is scaled by the log ratio of its smoothed
    frequencies in the two classes, and a logistic regression with an L2
    ``penalty`` is fitted to the scaled features in at most ``steps`` passes over
    the texts; texts weigh as much as their class has been thinned. N-grams in fewer than ``least_texts`` of the texts
    read are left out; where the smaller class has few texts, the limit is
    3 % of that class if this is less, and at least 2. Rows with a NULL label are ignored, NULL texts are
    empty. With one class only, every text gets that class's prior.
    """
    known = samples.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
    few, sizes = thinned(known, "toxic", per_class, seed=2)
    chosen = few.select(F.struct("doc_id", "toxic").alias("doc_id"), "text")
    rows = per_text(chosen, "held binary", lambda: lambda text: (features(text).tobytes(),)).collect()
    rows.sort(key=lambda r: (r.doc_id.doc_id is None, r.doc_id.doc_id, r.held))
    labels = np.array([r.doc_id.toxic for r in rows], float)
    total = sum(sizes.values())
    prior = (sizes.get(1, 0) + 0.5) / (total + 1)
    bias = float(np.log(prior / (1 - prior)))
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), bias)
    drawn = np.array([(labels == 0).sum(), (labels == 1).sum()], float)
    weight = np.array([sizes[0], sizes[1]])[labels.astype(int)] / drawn[labels.astype(int)]
    least_texts = min(least_texts, max(2, 0.03 * drawn.min()))
    return _regress([np.frombuffer(r.held, np.int32) for r in rows], labels, weight / weight.mean(),
                    bias, least_texts, penalty, steps)


def _regress(held: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, bias: float,
             least_texts: int, penalty: float, steps: int) -> ToxicityModel:
    """Newton's method with conjugate gradients for its linear systems, ``steps`` of them over all systems."""
    def spread(values: np.ndarray, size: int) -> np.ndarray:
        """For each n-gram the sum over the texts that hold it."""
        total = np.zeros(size)
        for own, value in zip(held, values):
            total[own] += value
        return total

    frequent = spread(np.ones(len(held)), 1 << BITS) >= least_texts
    place, size = (np.cumsum(frequent) - 1).astype(np.int32), int(frequent.sum())
    held = [place[own[frequent[own]]] for own in held]
    positive, negative = spread(labels, size), spread(1 - labels, size)
    ratio = np.log((positive + 1) / (labels.sum() + 2)) - np.log((negative + 1) / ((1 - labels).sum() + 2))

    # The last coefficient is the bias, which has no penalty.
    ridge = np.append(np.full(size, penalty), 0.0)

    def odds_of(beta: np.ndarray) -> np.ndarray:
        scaled = beta[:-1] * ratio
        return np.array([scaled[own].sum() for own in held]) + beta[-1]

    def back(values: np.ndarray) -> np.ndarray:
        return np.append(spread(values, size) * ratio, values.sum())

    def loss(beta: np.ndarray, odds: np.ndarray) -> float:
        return float((weight * (np.logaddexp(0, odds) - labels * odds)).sum() + (ridge * beta ** 2).sum() / 2)

    beta = np.append(np.zeros(size), bias)
    odds = odds_of(beta)
    while steps > 0:
        share = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        rest = -back(weight * (share - labels)) - ridge * beta
        curve, first = weight * share * (1 - share), rest @ rest
        if first < 1e-6 * len(held):
            break
        step, moved, along, left = np.zeros(size + 1), np.zeros(len(held)), rest, first
        while steps > 0 and left > 0.01 * first:
            ahead = odds_of(along)
            bent = back(curve * ahead) + ridge * along
            far = left / (along @ bent)
            step, moved, rest = step + far * along, moved + far * ahead, rest - far * bent
            left, before = rest @ rest, left
            along, steps = rest + left / before * along, steps - 1
        part, now = 1.0, loss(beta, odds)
        while part > 1e-6 and loss(beta + part * step, odds + part * moved) > now:
            part /= 2
        beta, odds = beta + part * step, odds + part * moved
    weights = np.zeros(1 << BITS, np.float32)
    weights[frequent] = beta[:-1] * ratio
    return ToxicityModel(weights, float(beta[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the probability of the toxic label between 0 and 1. A text of
    more than 4000 characters gets the highest score of its overlapping
    passages, so that a toxic one counts however long the rest is. NULL and
    empty texts, and those without letters, get the prior. Each row is scored
    on its own, whatever ids or texts repeat.
    """
    weights, bias = model

    def start():
        last = np.zeros(1 << BITS, np.int32)

        def odds(points):
            slots = _slots(points)
            place = np.arange(len(slots), dtype=np.int32)
            last[slots] = place
            # Of repeated n-grams only the last one counts.
            return bias + float(weights[slots[last[slots] == place]].sum(dtype=float))

        def of(text):
            points = letters(text or "")
            starts = range(0, max(1, len(points) - SHARED), PASSAGE - SHARED)
            highest = max(odds(points[k:k + PASSAGE]) for k in starts)
            return (float(1 / (1 + np.exp(-np.clip(highest, -30, 30)))),)
        return of

    return per_text(docs, "score double", start)
