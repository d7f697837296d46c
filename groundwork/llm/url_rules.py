"""Verdicts on URLs from pattern rules that are found by their rarest literal token."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.llm.texts import per_text

TOKEN = re.compile(r"[a-z0-9]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


class Rule(NamedTuple):
    """``pattern`` is searched in ``host/path``; ``tokens`` are whole tokens that any match contains.

    Of the rules that match, the one with the highest ``rank`` decides; the
    first in a tie. ``name`` is reported with it.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int = 0
    name: str | None = None


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with its subdomains and the paths that start with ``path``; longer ones win."""
    # The path's last token may go on in the URL, so it can't be looked up as a whole.
    whole = path[:path.rfind("/") + 1]
    return Rule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                (*TOKEN.findall(host), *TOKEN.findall(whole.translate(LOWER))),
                verdict, rank=1 + len(host) + len(path), name=host + path)


def word_rule(*words: str, verdict: str = "block") -> Rule:
    """A rule for URLs that hold the words next to each other, separated by one character at most."""
    return Rule(r"(?i)(?<![a-z0-9])" + "[^a-z0-9]".join(map(re.escape, words)) + r"(?![a-z0-9])",
                tuple(words), verdict)


# Word pairs typical of spam hosts and paths.
SPAM_RULES = (
    word_rule("casino", "win"), word_rule("online", "casino"), word_rule("free", "slots"),
    word_rule("cheap", "pills"), word_rule("buy", "viagra"), word_rule("payday", "loan"),
    word_rule("xxx", "video"), word_rule("adult", "dating"), word_rule("replica", "watches"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path; both empty without ``://``. The host's ASCII letters are lower-cased."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def _tokens(host: str, path: str) -> set[str]:
    return set(TOKEN.findall((host + path).translate(LOWER)))


def token_counts(pages: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """In how many URLs each literal token of the rules occurs, over all ``pages``."""
    wanted = {t for rule in rules for t in rule.tokens}

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for url in batch["url"]:
                total.update(_tokens(*split_url(url)) & wanted)
        if total:
            yield pd.DataFrame({"token": list(total), "n": list(total.values())})

    found = pages.select("url").mapInPandas(count, "token string, n bigint")
    return {r.token: r.n for r in found.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def judge(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    The rules are filed under whichever of their tokens the fewest URLs
    contain. A URL's own tokens then fetch the few rules that could match, and
    only those run their regular expressions; rules without a token are tried
    on every URL. The index is as large as the rule list the caller passes.

    ``rule`` is the deciding rule's name, if it has one. Without a match the
    verdict is ``allow``. NULL URLs and those without ``://`` have an empty
    host and path. Repeated rows are each judged alike.
    """
    rules = list(rules)
    seen = token_counts(pages, rules)
    filed: dict[str | None, list[int]] = defaultdict(list)
    for k, rule in enumerate(rules):
        filed[min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default=None)].append(k)

    def start():
        patterns = [re.compile(r.pattern) for r in rules]

        def of(url):
            host, path = split_url(url)
            near = {k for t in _tokens(host, path) & filed.keys() for k in filed[t]} | set(filed.get(None, ()))
            fits = [k for k in near if patterns[k].search(host + path)]
            if not fits:
                return host, path, None, "allow"
            rule = rules[min(fits, key=lambda k: (-rules[k].rank, k))]
            return host, path, rule.name, rule.verdict
        return of

    return per_text(pages, "host string, path string, rule string, verdict string", start, "page_id", "url")
