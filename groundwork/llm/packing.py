"""Packing tokenised documents into training sequences along a Hilbert curve."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groundwork.llm.texts import in_parts, per_text
from groundwork.session import fresh_subdir

AXES, AXIS_BITS = 4, 12
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, " \
         "sequence_id bigint, offset bigint"


# Words of these characters keep their form when normalised, but for lower case.
SIMPLE = re.compile("[!-~À-ÖØ-öø-ÿ]+")
SIMPLE_TEXT = re.compile("[ \t\n\r!-~À-ÖØ-öø-ÿ]+")
# Python takes these separators for white space, tokenizers take them for text.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def _id_bytes(path: str) -> int:
    """Bytes that each of the tokenizer's ids needs, 2 or 4."""
    return 2 if max(_tokenizer(path).get_vocab().values()) < 1 << 16 else 4


def _byte_letters() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte: itself if visible, else one from 256 on."""
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {b: 256 + k for k, b in enumerate(hidden)}


@cache
def _split_pattern(path: str) -> re.Pattern | None:
    """The pattern of the pieces that a lower-casing, byte-level BPE tokenizer looks up; None for other kinds.

    It holds for texts of simple characters.
    """
    made = json.loads(_tokenizer(path).to_str())
    steps = [made["normalizer"], made["pre_tokenizer"]]
    normal, split = [[p["type"] for p in (s or {}).get(of, [])] for s, of in zip(steps, ("normalizers", "pretokenizers"))]
    if normal != ["NFC", "Replace", "Lowercase"] or split != ["Split", "ByteLevel"] or made["model"]["type"] != "BPE":
        return None
    pattern = made["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    # The lower-case letters and the digits among the simple characters; re is faster than regex.
    for written, simple in ((r"\p{L}", "a-zß-öø-ÿ"), (r"\p{N}", "0-9")):
        pattern = pattern.replace(written, simple)
    return None if r"\p" in pattern else re.compile(pattern)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins what white space separates.

    The ids of up to ``remembered`` strings are kept, because many words recur.
    A text of simple characters is split by the tokenizer's own pattern, and its
    pieces are looked up in the tokenizer's model directly, which gives the same
    ids at a fraction of the cost. In other texts, the stretches between white
    space are encoded one by one. Texts that hold a special token or a
    separator character are encoded in one go.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        self.tokenizer, self.remembered = _tokenizer(path), remembered
        self.known: dict[str, bytes] = {}
        self.model, self.pieces = self.tokenizer.model, _split_pattern(path)
        self.letters, self.width = _byte_letters(), _id_bytes(path)
        self.marks = [*SEPARATORS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]

    def _piece(self, piece: str) -> bytes:
        if piece not in self.known:
            written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            self.known[piece] = b"".join([t.id.to_bytes(self.width, "little") for t in self.model.tokenize(written)])
        return self.known[piece]

    def _learn(self, words: list[str]) -> None:
        other = []
        for word in words:
            if self.pieces and SIMPLE.fullmatch(word):
                found = self.pieces.findall(word.lower())
                self.known[word] = self._piece(found[0]) if len(found) == 1 else b"".join(map(self._piece, found))
            else:
                other.append(word)
        for k in range(0, len(other), 10_000):
            part = other[k:k + 10_000]
            for word, made in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(made.ids, f"<u{self.width}").tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned little-endian integers of ``width`` bytes."""
        if any(mark in text for mark in self.marks):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()
        if len(self.known) > self.remembered:
            self.known.clear()
        if self.pieces and SIMPLE_TEXT.fullmatch(text):
            pieces = self.pieces.findall(text.lower())
            for piece in dict.fromkeys(pieces):
                if piece not in self.known:
                    self._piece(piece)
            return b"".join(map(self.known.__getitem__, pieces))
        words = text.split()
        self._learn([w for w in dict.fromkeys(words) if w not in self.known])
        return b"".join([self.known[w] for w in words])


def hilbert_key(axes, bits: int = AXIS_BITS):
    """Positions of integer points on the Hilbert curve through a cube of ``2 ** bits`` a side.

    ``axes`` has one number, or an array of the points' numbers, per dimension.
    """
    x = [np.asarray(a, np.int64) for a in axes]
    masks = [1 << b for b in reversed(range(1, bits))]
    for q in masks:
        for i in range(len(x)):
            far = (x[i] & q) != 0
            swap = np.where(far, 0, (x[0] ^ x[i]) & q - 1)
            x[0] = x[0] ^ np.where(far, q - 1, swap)
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.bitwise_xor.reduce([np.where(x[-1] & q, q - 1, 0) for q in masks])
    key = 0
    for b in reversed(range(bits)):
        for v in x:
            key = key << 1 | (v ^ flip) >> b & 1
    return key


@cache
def _signs(tokens: int) -> np.ndarray:
    """For each token id below ``tokens`` a pseudo-random bit per axis, in 16 bits each so that they add up apart."""
    mixed = np.arange(tokens, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return sum((mixed >> np.uint64(40 + a) & np.uint64(1)) << np.uint64(16 * a) for a in range(AXES))


def direction(ids: np.ndarray) -> list[float]:
    """A document's hashed token counts, projected to a few dimensions and divided by its length.

    Each token adds a fixed pseudo-random direction of plus and minus ones.
    Documents with similar shares of tokens get close points, however long they are.
    """
    signs, most, total = _signs(1 << max(16, int(ids.max()).bit_length())), (1 << 16) - 1, [0] * AXES
    for k in range(0, len(ids), most):
        part = int(signs[ids[k:k + most]].sum())
        total = [t + (part >> 16 * a & most) for a, t in enumerate(total)]
    return [2 * t / len(ids) - 1 for t in total]


def tokenise(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Return ``doc_id, ids, tokens, direction``: packed token ids with ``end`` appended, their number and direction."""
    def start():
        encode = WordEncoder(tokenizer)
        last = end.to_bytes(encode.width, "little")

        def of(text):
            ids = encode(text or "") + last
            return ids, len(ids) // encode.width, direction(np.frombuffer(ids, f"<u{encode.width}"))
        return of

    return per_text(docs, "ids binary, tokens bigint, direction array<double>", start)


def placed(tokenised: DataFrame) -> DataFrame:
    """Add ``place``, the document's position on the Hilbert curve.

    Directions are centred on the mean of all documents and scaled by their
    spread, so that the documents fill the curve's cube.
    """
    axes = [F.col("direction")[a] for a in range(AXES)]
    moments = tokenised.agg(*[F.avg(a) for a in axes], *[F.stddev_pop(a) for a in axes]).first()
    centre, spread = (np.array([m or 0.0 for m in part]) for part in (moments[:AXES], moments[AXES:]))

    @F.pandas_udf("bigint")
    def place(points: pd.Series) -> pd.Series:
        around = (np.stack(points.to_numpy()) - centre) / np.maximum(spread, 1e-9)
        side = 1 << AXIS_BITS
        cells = np.clip(((np.tanh(around) + 1) / 2 * side).astype(np.int64), 0, side - 1)
        return pd.Series(hilbert_key(cells.T))

    return tokenised.withColumn("place", place("direction"))


def _sizes(tokens: int, most: int) -> Iterator[int]:
    """Full sequences, then the powers of two that add up to the rest."""
    yield from [most] * (tokens // most)
    rest = tokens % most
    yield from (1 << b for b in reversed(range(most.bit_length())) if rest >> b & 1)


def pack(docs: DataFrame, tokenizer: str, end: int, most: int = 4096) -> DataFrame:
    """Cut all documents (``doc_id, text``) into sequences of ``most`` tokens, similar ones together.

    The tokenised documents are written to the shared folder, sorted by range
    along the curve (ties by id), and each task fills sequences with
    neighbouring documents one after the other. What is left at the end of a
    task is laid out in sequences whose lengths are powers of two, so nothing
    is padded. ``tokenizer`` is the path of a tokenizer file that executors can
    open.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the
    document's ids, their CRC-32, the document's ``doc_tokens``, and
    ``sequence_id`` with ``offset``. NULL and empty texts are the ``end`` token
    alone. Rows that repeat an id are packed as documents of their own.
    """
    spark = docs.sparkSession
    folder = fresh_subdir(spark, "tokenised")
    tokenise(docs, tokenizer, end).write.mode("overwrite").parquet(folder)
    near = placed(spark.read.parquet(folder))
    tasks = _tasks(spark, near)
    ordered = (near.repartitionByRange(tasks, "place", "doc_id", F.xxhash64("ids"))
                   .sortWithinPartitions("place", "doc_id", F.xxhash64("ids"))
                   .select("doc_id", "ids", "tokens", F.spark_partition_id().alias("task")))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used, held, waiting, width = 0, 0, [], 0, 4
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.int64()] * len(names)

        def rows(parts: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), types)], names)

        def cut(pieces, length: int) -> list[tuple]:
            """Place the pieces one after the other into the open sequence of this length."""
            nonlocal sequence, used
            made = []
            for doc_id, ids, at, total in pieces:
                while len(ids):
                    part = ids[:width * (length - used)]
                    n, wide = len(part) // width, np.frombuffer(part, f"<u{width}").astype("<u4")
                    made.append((doc_id, at, n, zlib.crc32(wide), total, sequence, used))
                    ids, at, used = ids[len(part):], at + n, used + n
                    if used == length:
                        sequence, used = sequence + 1, 0
                        length = next(following, most)
            return made

        following: Iterator[int] = iter(())
        for batch in in_parts(batches):
            made = []
            if batch.num_rows and not sequence and not held:
                sequence = batch.column(3)[0].as_py() << 40
            for doc_id, ids, tokens in zip(*(batch.column(c).to_pylist() for c in range(3))):
                width = len(ids) // tokens
                held.append((doc_id, memoryview(ids), 0, tokens))
                waiting += tokens
                if waiting >= most:
                    # Keep what is beyond the last full sequence: its length is known only at the end.
                    over = waiting % most
                    doc_id, ids, at, total = held[-1]
                    first = len(ids) - width * over
                    made += cut([*held[:-1], (doc_id, ids[:first], at, total)], most)
                    held, waiting = [(doc_id, ids[first:], at + first // width, total)] if over else [], over
            if made:
                yield rows(made)
        if held:
            following = _sizes(waiting, most)
            yield rows(cut(held, next(following)))

    return ordered.mapInArrow(fill, PIECES)


def _tasks(spark: SparkSession, near: DataFrame, task_bytes: int = 64 << 20) -> int:
    """So many tasks that each sorts about ``task_bytes`` of ids, and at least the session's shuffle partitions."""
    total = near.agg(F.sum(F.length("ids"))).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // task_bytes))
