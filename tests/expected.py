"""The wide fact and the analytics tables worked out row by row in Python.

The only SQL used picks the latest version of each base record; everything
else is dictionaries and whole numbers.
"""

from __future__ import annotations


def rounded(n, d) -> int | None:
    """``n / d`` to the nearest whole number, halves away from zero."""
    n, d = int(n), int(d)
    return (1 if n >= 0 else -1) * ((2 * abs(n) + d) // (2 * d))


def share(n, d, factor: int = 1) -> int | None:
    """A ratio: 0 unless the denominator is positive, else unknown if the numerator is."""
    if d is None or d <= 0:
        return 0
    return None if n is None else rounded(n * factor, d)


def total(values) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def mean(values) -> int | None:
    known = [v for v in values if v is not None]
    return rounded(sum(known), len(known)) if known else None


def times(a, b):
    return None if a is None or b is None else a * b
