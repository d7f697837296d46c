"""Personal data in texts: fixed patterns, and a semi-Markov random field for altered spellings."""

from __future__ import annotations

import math
import random
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from groundwork.llm.texts import per_text

KINDS = ("email", "ip", "card", "phone")

# The part before the @ is found from the @ backwards, which keeps long runs of letters cheap.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

# An entity of the random field has this many tokens and digits at most.
LONGEST_TOKENS, MOST_DIGITS = 28, 19
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.S)
NUMBERS = re.compile(r"[(+]?[0-9](?:[][ ().-]{0,3}[0-9]){3,}+")
AT = r"(?:\s?[(\[{]\s?at\s?[)\]}]\s?|\sat\s)"
DOT = r"(?:\s?[(\[{]\s?dot\s?[)\]}]\s?|\sdot\s|\.)"
# Every match of SPELT_MARK holds one of these; a plain search for it is cheaper.
NEAR_AT = re.compile(r"[\s(\[{]at[\s)\]}]", re.I)
SPELT_MARK = re.compile(rf"{AT}(?=[A-Za-z0-9-]{{1,63}}{DOT}[A-Za-z])", re.I)
SPELT_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+", re.I)
SPELT_EMAIL = re.compile(rf"[A-Za-z0-9][A-Za-z0-9._%+-]*{AT}[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+", re.I)
SPELT_IP = re.compile(r"[0-9]{1,3}(?:\s?\[\.\]\s?|\s\.\s)[0-9]{1,3}(?:\s?\[\.\]\s?|\s\.\s)[0-9]{1,3}"
                      r"(?:\s?\[\.\]\s?|\s\.\s)[0-9]{1,3}")
CUES = {"phone": {"call", "phone", "tel", "telephone", "mobile", "fax", "cell", "whatsapp", "text"},
        "card": {"card", "visa", "mastercard", "amex", "credit", "debit"},
        "ip": {"ip", "host", "server", "address", "ping"},
        "email": {"mail", "email", "contact", "write", "reach"}}


def luhn(digits: str) -> bool:
    """Whether the digits pass the check-digit test of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all plainly written addresses and numbers, leftmost first within a kind.

    A match that fails its check (number range, digit count, check digit) is
    dropped whole; nothing inside it is tried again.
    """
    found = []
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        after = domain.end() if domain else at + 1
        if domain:
            found.append((start, after, "email"))
        at = text.find("@", after)
    if not re.search("[0-9]", text):
        return found
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups()):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _describe(span: str, left: str, right: str) -> list[str]:
    """Features of a whole candidate span between its neighbours."""
    digits = NO_DIGIT.sub("", span)
    cue = (re.findall(r"[A-Za-z]+", left[-24:]) or [""])[-1].lower()
    n = len(digits)
    size = next(k for k in (0, 6, 8, 9, 11, 13, 19, 99) if n <= k)
    shape = re.sub(r"[0-9]+", "9", span)
    made = ["any", f"digits{size}", f"groups{min(6, shape.count('9'))}"]
    made += [f"cue-{kind}" for kind, words in CUES.items() if cue in words]
    fours = re.fullmatch(r"[0-9]{4}([ .-]{1,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}", span)
    made += [name for name, holds in (
        ("spelt-email", SPELT_EMAIL.fullmatch(span)), ("spelt-ip", SPELT_IP.fullmatch(span)),
        ("area", re.fullmatch(r"\([0-9]{2,5}\)[ -]?[0-9]{3,4}[ .-][0-9]{3,5}", span)),
        ("three", re.fullmatch(r"[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}", span)),
        ("fours-right", fours and luhn(digits)), ("fours-wrong", fours and not luhn(digits)), ("letters", re.search("[A-Za-z]", span)),
        ("date", re.match(r"(?:19|20)[0-9]{2}[-. ]?[0-9]{2}", span)),
        ("cut", re.search(r"[A-Za-z0-9][._%+-]?$", left) or re.match(r"[._%+-]?[A-Za-z0-9]", right)),
        ("sentence", re.search(r"[a-z][.][A-Z][a-z]", span)),
        ("loose", span[0] in " .-)]" or span[-1] in " .-(["),
    ) if holds]
    return made


def _segments(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """The number of tokens in a stretch, and its candidate spans: token range, place and features."""
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
    found = []
    for i, (a, _) in enumerate(tokens):
        if text[a].isspace():
            continue
        digits, marked = 0, False
        for j in range(i, min(len(tokens), i + LONGEST_TOKENS)):
            b, c = tokens[j]
            digits += c - b if text[b].isascii() and text[b].isdigit() else 0
            marked = marked or text[b:c].lower() == "at" or text[b:c] == "[" or text[b - 1:c + 1] == " . "
            if digits > MOST_DIGITS:
                break
            if (digits >= 7 or marked) and text[b].isalnum() and j > i:
                found.append((i, j + 1, a, c, _describe(text[a:c], text[max(0, a - 32):a], text[c:c + 2])))
    return len(tokens), found


def _examples(count: int, seed: int) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Made-up sentences with the spans of the altered addresses and numbers in them."""
    r = random.Random(seed)

    def some(n: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(n))

    def word() -> str:
        return "".join(r.choice(("an", "el", "mo", "ri", "ta", "ker", "lo", "us")) for _ in range(r.randint(2, 3)))

    def card(gap: str) -> str:
        body = "4" + some(14)
        digits = body + next(d for d in "0123456789" if luhn(body + d))
        return gap.join(digits[k:k + 4] for k in range(0, 16, 4))

    def email() -> str:
        at, dot = r.choice(((" at ", " dot "), ("(at)", "(dot)"), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", ".")))
        return f"{word()}{r.choice(('', '.', '_'))}{word()}{at}{word()}{dot}{r.choice(('com', 'org', 'net', 'de'))}"

    kinds = {
        "email": [email],
        "ip": [lambda: "[.]".join(str(r.randint(1, 255)) for _ in range(4)),
               lambda: " . ".join(str(r.randint(1, 255)) for _ in range(4))],
        "card": [lambda: card("."), lambda: card(" - "), lambda: card("  ")],
        "phone": [lambda: f"({some(3)}) {some(3)}-{some(4)}", lambda: f"{some(3)}-{some(3)}-{some(4)}",
                  lambda: f"{some(3)} {some(3)} {some(4)}", lambda: f"{some(3)}.{some(3)}.{some(4)}"],
    }
    others = [lambda: some(16), lambda: some(10), lambda: f"20{some(2)}-0{r.randint(1, 9)}-1{some(1)}",
              lambda: f"20{some(2)} 20{some(2)} 20{some(2)}", lambda: f"{some(4)}.{some(6)}",
              lambda: f"978-{some(1)}-{some(2)}-{some(6)}-{some(1)}", lambda: f"20{some(2)}-12-1{some(1)} 1{some(1)}",
              lambda: " ".join(some(r.randint(1, 5)) for _ in range(5)), lambda: some(8), lambda: f"{some(4)} {some(4)}",
              lambda: f"{some(4)}-{some(4)}-{some(4)}-{some(4)}", lambda: f"{word()} at {word()}",
              lambda: f"{word()} at {word()}. {word()}",
              lambda: f"{word()} at {word()}.{word().capitalize()}", lambda: f"[{some(2)}] [{some(4)}]"]
    made = []
    for _ in range(count):
        text, spans = word() + " ", []
        for _ in range(r.randint(1, 3)):
            kind = r.choice((*KINDS, None, None))
            if kind:
                if r.random() < 0.4:
                    text += f"{r.choice(sorted(CUES[kind]))}{r.choice((' ', ': '))}"
                item = r.choice(kinds[kind])()
                spans.append((len(text), len(text) + len(item), kind))
            else:
                item = r.choice(others)()
            text += f"{item}{r.choice((' ', ', ', '. ', chr(10)))}{word()} {word()} "
        made.append((text, spans))
    return made


@cache
def train(count: int = 400, seed: int = 1, steps: int = 60, rate: float = 0.5) -> dict[str, np.ndarray]:
    """Weights of each span feature for each kind, by gradient ascent on the likelihood of labelled sentences.

    The labels are joint segmentations: sums over all of them, from both ends
    of a sentence, give the expected features that the observed ones are
    compared with. Tokens outside any entity score zero.
    """
    names: dict[str, int] = {}
    sentences, described, gold = [], [], []
    for text, spans in _examples(count, seed):
        n, found = _segments(text, 0, len(text))
        kinds = {(a, b): KINDS.index(k) for a, b, k in spans}
        sentences.append((n, [(i, j) for i, j, *_ in found]))
        described += [[names.setdefault(f, len(names)) for f in made] for *_, made in found]
        gold += [kinds.get((a, b), -1) for _, _, a, b, _ in found]
    held = np.zeros((len(described), len(names)))
    for k, own in enumerate(described):
        held[k, own] = 1
    true = np.array(gold)[:, None] == np.arange(len(KINDS))
    weights, seen = np.zeros((len(names), len(KINDS))), np.zeros((len(names), len(KINDS)))
    for _ in range(steps):
        scores = held @ weights
        total = np.logaddexp.reduce(scores, axis=1)
        outside = np.concatenate([_outside(n, spans, total[k:k + len(spans)].tolist()) for (n, spans), k in zip(
            sentences, np.cumsum([0, *[len(spans) for _, spans in sentences]]))])
        slope = held.T @ (true - np.exp(np.minimum(0, outside[:, None] + scores))) - 0.02 * weights
        seen += slope ** 2
        weights += rate * slope / np.sqrt(seen + 1e-9)
    return {name: weights[k] for name, k in names.items()}


def _outside(n: int, spans: list[tuple[int, int]], total: list[float]) -> np.ndarray:
    """For each span, the log share of everything beside it among all segmentations of ``n`` tokens."""
    ends: list[list[int]] = [[] for _ in range(n + 1)]
    starts: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (i, j) in enumerate(spans):
        ends[j].append(k)
        starts[i].append(k)
    ahead, back = [0.0] * (n + 1), [0.0] * (n + 1)
    for t in range(1, n + 1):
        ahead[t] = _log_sum([ahead[t - 1], *[ahead[spans[k][0]] + total[k] for k in ends[t]]])
    for t in range(n - 1, -1, -1):
        back[t] = _log_sum([back[t + 1], *[back[spans[k][1]] + total[k] for k in starts[t]]])
    return np.array([ahead[i] + back[j] - ahead[n] for i, j in spans])


def _log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _best(n: int, found: list, weights: dict[str, np.ndarray]) -> list[tuple[int, int, str]]:
    """The entities of the most likely segmentation of ``n`` tokens."""
    ends: list[list[tuple]] = [[] for _ in range(n + 1)]
    for i, j, a, b, made in found:
        scores = sum(weights[f] for f in made if f in weights)
        ends[j].append((float(scores.max()), i, (a, b, KINDS[int(scores.argmax())])))
    best: list[tuple[float, int, tuple | None]] = [(0.0, 0, None)]
    for t in range(1, n + 1):
        # In a tie an entity goes on, so that an address keeps all parts of its domain.
        options = [*[(best[i][0] + s, i, span) for s, i, span in ends[t]], (best[t - 1][0], t - 1, None)]
        best.append(max(options, key=lambda o: o[0]))
    spans, t = [], n
    while t:
        _, before, span = best[t]
        spans += [span] if span else []
        t = before
    return spans[::-1]


def _around_at(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch around a spelt-out @: some words on both sides, and the whole address however long it is."""
    before = start
    while before and text[before - 1] in LOCAL:
        before -= 1
    domain = SPELT_DOMAIN.match(text, end)
    return min(before, max(0, start - 64)), max(domain.end() if domain else end, end + 96)


def altered_spans(text: str, taken: list[tuple[int, int, str]], weights: dict[str, np.ndarray]) -> list[tuple[int, int, str]]:
    """Entities that the random field finds outside the spans already ``taken``.

    Only stretches with enough digits or a spelt-out @ can hold one. Between
    them nothing but outside tokens is possible, so that solving each stretch
    on its own gives the best segmentation of the whole text.
    """
    near = [(m.start(), m.end()) for m in NUMBERS.finditer(text)
            if "[" in m[0] or " . " in m[0] or len(NO_DIGIT.sub("", m[0])) >= 7]
    if NEAR_AT.search(text):
        near += [_around_at(text, *m.span()) for m in SPELT_MARK.finditer(text)]
    if not near:
        return []
    stretches: list[list[int]] = []
    for a, b in sorted(near):
        if stretches and a <= stretches[-1][1]:
            stretches[-1][1] = max(b, stretches[-1][1])
        else:
            stretches.append([a, b])
    taken, k, found = sorted(taken), 0, []
    for a, b in stretches:
        b = min(b, len(text))
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        at, cuts, t = a, [], k
        while t < len(taken) and taken[t][0] < b:
            cuts.append((at, taken[t][0]))
            at = max(at, taken[t][1])
            t += 1
        for start, end in [*cuts, (at, b)]:
            if end - start >= 7:
                found += _best(*_segments(text, start, end), weights)
    return found


def find(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its ``found`` spans for every row of ``docs`` (``doc_id, text``).

    Each span has ``start``, ``end`` (exclusive, in code points), ``kind``
    (``email``, ``ip``, ``card`` or ``phone``) and ``plain``: true if a fixed
    pattern found it, false if the random field did. They are sorted by start,
    then by kind in that order. Pattern spans of different kinds may overlap;
    those of the random field overlap none. NULL and empty texts have no
    spans; repeated rows are each searched alike.
    """
    weights = train()

    def start():
        def of(text):
            plain = pattern_spans(text or "")
            every = [(a, b, k, True) for a, b, k in plain]
            every += [(a, b, k, False) for a, b, k in altered_spans(text or "", plain, weights)]
            every.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
            return ([{"start": a, "end": b, "kind": k, "plain": p} for a, b, k, p in every],)
        return of

    return per_text(docs, "found array<struct<start: int, end: int, kind: string, plain: boolean>>", start)
