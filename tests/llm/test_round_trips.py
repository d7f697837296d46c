"""Archives and packed sequences read back exactly."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from groundwork.llm import packing, web_archive
from tests.llm.rows import documents


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>ä</p>", "<p>ä</p>", None, "", "x" * 300_000, "a\r\n\r\nb", "<p>ä</p>"]
    rows = [(k, f"http://h/{k} \r\n", h, "x") for k, h in enumerate(html)] + [(0, None, html[0], "x"), (None, None, "solo", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string").repartition(3)
    folder = str(tmp_path / "warc")
    web_archive.write(pages, folder, file_bytes=1000).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    got = web_archive.read(index, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        payload = ("solo" if r.page_id is None else html[r.page_id] or "").encode()
        first = None if r.page_id is None else [h or "" for h in html].index(html[r.page_id] or "")
        assert (r.payload_bytes, r.payload_digest) == (len(payload), web_archive.digest_of(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    some = web_archive.read(index.where("page_id = 4"), folder).collect()
    assert [r.page_id for r in some] == [4]


def test_packed_pieces_hold_every_token_once(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [f"Word{k % 7} and  more\twords, it's {k}! " * (k % 50) for k in range(120)] + [None, "", "É é ß"] + ["same"] * 30
    whole = Tokenizer.from_file(path)
    want = {k: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts, 1)}
    pieces = packing.pack(documents(spark, texts), path, end=2, most=64).collect()
    sequences, covered = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = want[p.doc_id][p.start:p.start + p.length]
        assert (len(ids), p.doc_tokens) == (p.length, len(want[p.doc_id]))
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id].append((p.start, p.length))
    for parts, sizes in ((sequences.values(), None), (covered.values(), {len(i) for i in want.values()})):
        for own in parts:
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            assert at in sizes if sizes else at <= 64 and at & (at - 1) == 0
    assert set(covered) == set(want)
    assert packing.pack(documents(spark, ["a"]).limit(0), path, end=2).count() == 0


def test_documents_lie_by_content_not_by_length(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r, topics = random.Random(5), [[f"{a}{b}" for a in "bcdfghklmnprst" for b in part] for part in ("a", "e", "i", "o", "u", "y")]
    texts = [" ".join(r.choices(topics[k % 6], k=r.choice((60, 300, 2000)))) for k in range(240)]
    once = " ".join(r.choices(topics[0], k=200))
    ids = packing.WordEncoder(path)
    near, far = (packing.direction(np.frombuffer(ids(t), f"<u{ids.width}")) for t in (once, f"{once} " * 1000))
    assert np.allclose(near, far)
    sequences = defaultdict(set)
    for p in packing.pack(documents(spark, texts), path, end=2, most=1024).collect():
        sequences[p.sequence_id].add(p.doc_id)
    met = [a % 6 == b % 6 for own in sequences.values() for a in own for b in own if a < b]
    assert sum(met) / len(met) > 0.5  # one in six by chance


def test_hilbert_neighbours_touch():
    cells = {int(packing.hilbert_key([x, y, z], 3)): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(cells[k], cells[k + 1])) == 1 for k in range(511))


def test_words_get_the_ids_that_the_whole_text_gets():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encode = Tokenizer.from_file(path), packing.WordEncoder(path, remembered=20)
    texts = ["It's DON'T 'tis we'll!! '' !'s \"'re\"", "Straße ÀÉ×÷ naïve ªº µ ²3 12 a_b-c__D9x", "İI ſ ẞ ΑΣ é", "",
             "a\x1cb c", "<|endoftext|> x<|startoftext|>y", "a b　c\x85d e", "\xad x\xady \x00\x01a\x7f", "日本語 テ、 😀😀"]
    for text in texts * 2:
        assert np.frombuffer(encode(text), f"<u{encode.width}").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
