"""Near-duplicates, benchmark passages and URL rules against brute force."""

from __future__ import annotations

import random

import numpy as np

from groundwork.llm import contamination, simhash, url_rules
from tests.llm.rows import by_id, documents


def _components(prints, distance):
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


def test_groups_of_near_duplicates(spark):
    r = random.Random(5)
    texts = []
    for _ in range(25):
        words = [f"w{r.randrange(5000)}" for _ in range(r.choice((2, 40, 400)))]
        for copy in range(r.randint(1, 4)):
            texts.append(" ".join([*words, *["more"] * (copy // 2)]))
    texts += [None, "", " \n", "One two", "one two"]
    got = by_id(simhash.near_duplicates(documents(spark, texts)))
    prints = np.array([simhash.fingerprint(t, 3) for t in texts], np.uint64)
    labels = _components(prints, 3)
    for k in range(len(texts)):
        assert int(got[k + 1].fingerprint, 16) == int(prints[k])
        assert got[k + 1].component_id == labels[k] + 1
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_links_connect_dense_groups_cut_into_blocks(spark):
    r = random.Random(6)
    prints = {r.getrandbits(63) for _ in range(50)}
    centre = r.getrandbits(63)
    prints |= {centre ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) for _ in range(300)}
    known = np.array(sorted(prints), np.uint64)
    df = spark.createDataFrame([(int(p),) for p in known], "fingerprint bigint")
    links = [(r.a, r.b) for r in simhash.link(df, 3, block_rows=40).collect()]
    parent = {int(p): int(p) for p in known}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    labels = _components(known, 3)
    roots = [root(int(p)) for p in known]
    assert len({(a, b) for a, b in zip(labels, roots)}) == len(set(labels)) == len(set(roots))


def test_pigeonhole_groups_cover_the_distance():
    sample = np.array([random.Random(7).getrandbits(64) for _ in range(500)], np.uint64)
    for total in (500, 10 ** 6, 10 ** 10):
        parts = simhash.allocate(sample, total, 3)
        # Differences that stay above every group's allowance need more than three bits.
        assert sum(p.distance + 1 for p in parts) > 3
        assert len({b for p in parts for b in p.bits}) == sum(len(p.bits) for p in parts)


def test_shared_passages_equal_direct_search(spark):
    r = random.Random(8)
    vocabulary = [f"v{k}" for k in range(12)]
    items = [" ".join(r.choice(vocabulary) for _ in range(n)) for n in (30, 12, 10, 9, 4, 1, 25)] + [None, "?!", "Só uma"]
    texts = [" ".join(r.choice(vocabulary) for _ in range(r.randint(0, 60))) for _ in range(60)]
    texts += [f"x, {items[0].upper()}! y", f"{items[1]} {items[1]}", None, "", items[3], "só UMA"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = by_id(contamination.overlap(documents(spark, texts), bench))
    for k, text in enumerate(texts, 1):
        words = (text or "").lower().replace(",", " ").replace("!", " ").split()
        hit, found = set(), set()
        for item, body in enumerate(items):
            own = (body or "").lower().replace("?!", "").split()
            n = min(10, len(own))
            passages = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in passages:
                    hit |= set(range(i, i + n))
                    found.add(item)
        assert (got[k].n_words, got[k].n_hit, got[k].n_items, got[k].contaminated) == (len(words), len(hit), len(found), bool(hit))


def test_url_rules_by_longest_site_and_spam_words(spark):
    rules = [url_rules.site_rule("allow", "org"), url_rules.site_rule("block", "example.org", "/en/1"), *url_rules.SPAM_RULES]
    urls = {"https://A.Example.org/en/17?x": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://notexample.org/en/1": ("org/", "allow"), "http://my.casino-win.com/a": (None, "block"),
            "http://casinowin.com": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "http://org#/x": (None, "allow"),
            "http://casino-win.org/": ("org/", "allow")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: r for r in url_rules.judge(pages.union(pages), rules).collect()}
    assert [(got[k].rule, got[k].verdict) for k in range(len(urls))] == list(urls.values())
    assert (got[0].host, got[0].path) == ("a.example.org", "/en/17") and (got[5].host, got[5].path) == ("", "")
