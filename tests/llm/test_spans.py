"""Personal data and secrets against direct regular expressions, and what the models add."""

from __future__ import annotations

import random
import re

from groundwork.llm import personal_data, secret_scan
from tests.llm.rows import by_id, documents

PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SECRETS = {"assign": r"""((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
           "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def _digits(s):
    return re.sub("[^0-9]", "", s)


def _valid(kind, m):
    n = len(_digits(m[0]))
    return {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in m[0].split(".")),
            "card": lambda: 14 <= n <= 19 and personal_data.luhn(_digits(m[0])), "phone": lambda: 10 <= n <= 15,
            "assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}[kind]()


def _direct(text, patterns, flags=0):
    return sorted((m.start(), m.end(), k) for k, p in patterns.items()
                  for m in re.finditer(p, text, re.I | re.A if k == "assign" else flags) if _valid(k, m))


def _noise(seed, parts):
    r = random.Random(seed)
    return ["".join(r.choice(parts) for _ in range(r.randint(0, 60))) for _ in range(150)]


def test_personal_patterns_equal_direct_search():
    parts = ["a@b.c", "x.y@", "@@", "1.2.3.4", ".300.1", "+1 (017) 555-7713", "4111 1111 1111 1111", "-", " ", "é", "7", "ab", ".", "+"]
    for text in _noise(1, parts):
        assert sorted(personal_data.pattern_spans(text)) == _direct(text, PERSONAL)


def test_random_field_finds_spelt_out_data_and_leaves_plain_text(spark):
    texts = ["write to anna.lopez (at) example (dot) org today", "call (017) 555-7713 now", "server 10[.]20[.]30[.]40 down",
             "order 9807915762804491 of 2024-05-17 12:30", None, "", "we met at noon. dot com was a bubble",
             "a" * 200_000 + " " + "1" * 50_000, "😀 mail a@b.org"]
    got = {k: [(texts[k - 1][s.start:s.end], s.kind, s.plain) for s in r.found]
           for k, r in by_id(personal_data.find(documents(spark, texts))).items()}
    assert got[1] == [("anna.lopez (at) example (dot) org", "email", False)]
    assert got[2] == [("(017) 555-7713", "phone", False)]
    assert got[3] == [("10[.]20[.]30[.]40", "ip", False)]
    assert got[9] == [("a@b.org", "email", True)]
    assert all(got[k] == [] for k in (4, 5, 6, 7, 8))


def test_random_field_finds_every_way_to_spell_at():
    # Made-up addresses.
    weights = personal_data.train()
    for address in ("anna (At) example (Dot) com", "anna [ at ] example.com", "anna at example.com", "anna\tAT\texample.com"):
        text = f"write to {address} today"
        assert [(text[a:b], k) for a, b, k in personal_data.altered_spans(text, [], weights)] == [(address, "email")]
    for text in ("look at home.Then go on", "he was at work.And so was she", "we met at noon. Then we left"):
        assert personal_data.altered_spans(text, [], weights) == []


def test_random_field_finds_long_addresses_whole():
    # Made-up addresses, longer than the words looked at around them.
    weights = personal_data.train()
    for address in ("anna" * 40 + " (at) example (dot) org", "a.lopez (at) " + "example" * 8 + " (dot) " + "museum" * 9 + " (dot) org",
                    "x" * 100_000 + " at example.com"):
        text = f"write to {address} today"
        assert [(text[a:b], k) for a, b, k in personal_data.altered_spans(text, [], weights)] == [(address, "email")]


def test_random_field_finds_short_addresses_with_spaced_dots():
    weights = personal_data.train()
    for address in ("10 . 0 . 0 . 1", "8 . 8 . 8 . 8"):
        text = f"ping {address} now"
        assert [(text[a:b], k) for a, b, k in personal_data.altered_spans(text, [], weights)] == [(address, "ip")]


def test_secret_patterns_equal_direct_search_and_random_strings_are_added(spark):
    # Made-up credentials.
    parts = ["token=", "secret : '", "PASSWORD", "Api_Key", "=", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", " ", "\n", "x", '"']
    texts = _noise(2, parts) + [None, "", "see kJ8vQz2LpX9wRt5YbN3m for more", "see internationalisation_handler_module for more"]
    docs = documents(spark, texts)
    words = documents(spark, ["The quick brown fox jumps over the lazy dog while international handler modules settle"] * 200)
    model = secret_scan.train(secret_scan.samples(words))
    got = by_id(secret_scan.find(docs, model))
    assert len(got) == len(texts)
    for k, text in enumerate(texts[:150], 1):
        assert sorted((s.start, s.end, s.kind) for s in got[k].found if s.plain) == _direct(text, SECRETS)
    assert got[151].found == got[152].found == got[154].found == []
    assert [(s.start, s.end, s.kind) for s in got[153].found] == [(4, 24, "random")]
    clean = by_id(secret_scan.redact(docs, model))
    assert clean[153].text == "see [secret] for more" and clean[151].text is None and clean[154].text == texts[153]
    assert clean[153].found == "x" and secret_scan.find(docs.limit(0), model).count() == 0


def test_ordinary_long_strings_stay_and_random_ones_go(spark):
    words = "The quick brown fox jumps over the lazy dog while international handlers settle in hidden valleys about project archives"
    model = secret_scan.train(secret_scan.samples(documents(spark, [words, words.lower()] * 100)))
    plain = ["Name: ____________________ Date: x", "see https://example.org/en/2024/05/17/how-to-bake-bread", "z" * 100_000,
             "path /usr/local/lib/python3/site-packages/foo", "call 00000000000000000000 or 98079157628044912233 now",
             "-" * 40 + " =======================", "src/main/java/com/example/project/service/handlers", None, ""]
    # Made-up keys.
    r = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(r.choice(letters) for _ in range(r.randint(20, 60))) for _ in range(60)]
    got = by_id(secret_scan.redact(documents(spark, [*plain, *[f"use {k} here" for k in keys]]), model))
    assert [got[k].text for k in range(1, len(plain) + 1)] == plain
    assert sum(got[k].text == "use [secret] here" for k in range(len(plain) + 1, len(got) + 1)) >= 58
