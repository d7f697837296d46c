"""Writing pages to WARC files with an index, and reading selected records back by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import groundwork
from groundwork.session import ship_package

INDEX = "page_id bigint, url string, digest string, record_type string, refers_to bigint, " \
        "file string, offset bigint, length bigint"
CONTENT = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, " \
          "payload_bytes bigint, payload binary"


def digest_of(payload: bytes) -> str:
    """The SHA-1 digest in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, digest: str, refers_to, payload: bytes) -> bytes:
    """One compressed WARC record. A revisit has the HTTP header only, with the full payload's length."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _parse(record: bytes) -> dict:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = {k: re.search(r"urn:page:(-?\d+)", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number["WARC-Record-ID"] and int(number["WARC-Record-ID"][1]),
            "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number["WARC-Refers-To"] and int(number["WARC-Refers-To"][1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": None if revisit else payload}


def write(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 256 << 20) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``folder``; return their index.

    ``folder`` is a place that all executors share, as a path or URI that
    ``pyarrow.fs`` opens. The index has each record's ``offset`` and
    ``length`` in its ``file``, with URL, digest and record type. Of the
    records with equal payloads of at least ``least_bytes``, the one with the
    smallest ``page_id`` is a response and the others are revisits of it.

    A task that runs again writes new files, and the index names only those of
    the run that succeeded. It is computed when it is read, so write it to a
    table before reading records with it.

    NULL pages are empty payloads. Rows that repeat the smallest ``page_id``
    are responses as well, and so are rows without an id. A NULL URL is an
    empty target.
    """
    ship_package(pages.sparkSession, groundwork)
    own = pages.select(F.col("page_id").cast("bigint"), "url",
                       F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    own = own.withColumn("sha", F.sha1("payload"))
    first = (own.where(F.length("payload") >= least_bytes).groupBy("sha")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Pages that share a payload are spread over 32 keys, so that a frequent one doesn't fill a task.
    spread = F.pmod(F.xxhash64("page_id"), F.lit(32)).cast("int")
    first = first.select("sha", "first", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("part"))
    marked = own.withColumn("part", spread).join(first, ["sha", "part"], "left")
    repeats = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    marked = marked.select("page_id", "url", "payload", F.when(repeats, F.col("first")).alias("refers_to"))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store_in, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        store_in.create_dir(root, recursive=True)
        out, name = None, ""
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                if out is None or out.tell() >= file_bytes:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store_in.open_output_stream(f"{root}/{name}", compression=None)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                digest, offset = digest_of(payload), out.tell()
                out.write(_record(page_id, url, digest, refers_to, payload))
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit", refers_to,
                             name, offset, out.tell() - offset))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})
        if out is not None:
            out.close()

    return marked.mapInPandas(store, INDEX)


def read(index: DataFrame, folder: str, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """Read the records that the rows of ``index`` select (``file, offset, length``) and parse them.

    Records are sorted by place, and those no more than ``gap`` bytes apart
    are fetched in one read of at most ``most`` bytes (a longer record is one
    read). The number of tasks follows from the bytes to read, which are added
    up first, and large files are read by several tasks. ``payload`` is NULL for
    revisits; the other columns always describe the full payload. Repeated
    index rows give repeated records. A payload that doesn't have its digest
    raises an error.
    """
    ship_package(index.sparkSession, groundwork)
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // (2 * most)
    stretch = F.floor(F.col("offset") / (2 * most))
    placed = (index.select("file", "offset", "length").withColumn("stretch", stretch)
                   .repartition(tasks, "file", "stretch").sortWithinPartitions("file", "offset"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store_in, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        opened, source = "", None
        for batch in batches:
            waiting: list[tuple[str, int, int]] = []
            for name, offset, length in [*batch[["file", "offset", "length"]].itertuples(index=False), ("", 0, 0)]:
                if waiting and (name != waiting[0][0] or offset > sum(waiting[-1][1:]) + gap
                                or offset + length > waiting[0][1] + most):
                    if opened != waiting[0][0]:
                        if source is not None:
                            source.close()
                        opened = waiting[0][0]
                        source = store_in.open_input_file(f"{root}/{opened}")
                    begin = waiting[0][1]
                    data = source.read_at(max(o + n for _, o, n in waiting) - begin, begin)
                    found = [_parse(data[o - begin:o - begin + n]) for _, o, n in waiting]
                    for r in found:
                        if r["payload"] is not None and digest_of(r["payload"]) != r["payload_digest"]:
                            raise ValueError(f"damaged record of page {r['page_id']} in {opened}")
                    yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})
                    waiting = []
                waiting.append((name, offset, length))

    return placed.mapInPandas(fetch, CONTENT.replace(", ", ",")).select(*[c.split()[0] for c in CONTENT.split(", ")])
