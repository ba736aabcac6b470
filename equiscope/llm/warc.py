"""Web archives: pages written as WARC records, and a sequential reader.

Each record is one gzip member. The writer stores a payload once: of the pages
with equal payloads the one with the largest id holds it as a ``response``, and
the others are ``revisit`` records that refer to it. The reader takes an archive
from front to back: it inflates in small chunks, frames each record by its
declared length and checks its digests. A damaged archive raises an error.

A null page is an empty one. Rows that repeat the largest id of a payload are
all responses. An empty table gives no archives and no rows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm.shared import byte_texts, new_folder, saved
from equiscope.sources.tables import table_path

CHUNK = 1 << 16
SALTS = 32
BREAK = b"\r\n\r\n"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps only the HTTP header."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(0x21, 0x7F)))),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None
        if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)])
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + BREAK + block + BREAK) + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a stream, read chunk by chunk."""
    inflater, parts, data = zlib.decompressobj(31), [], b""
    while True:
        data = data or stream.read(CHUNK)
        if not data:
            break
        parts.append(inflater.decompress(data))
        data = inflater.unused_data
        if inflater.eof:
            yield b"".join(parts)
            inflater, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(urn: str | None) -> int | None:
    return None if urn is None else int(urn.strip("<>").rpartition(":")[2])


def parse(member: bytes) -> dict:
    """A record's fields, after its framing and digests have been checked."""
    head, _, rest = member.partition(BREAK)
    fields = _fields(head)
    length = int(fields["Content-Length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != BREAK:
        raise ValueError(f"record {fields['WARC-Record-ID']} isn't as long as it says")
    http, _, payload = block.partition(BREAK)
    whole = fields["WARC-Type"] == "response"
    found = {"WARC-Block-Digest": digest(block)} | ({"WARC-Payload-Digest": digest(payload)} if whole else {})
    for name, value in found.items():
        if fields[name] != f"sha1:{value}":
            raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its {name}")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload": payload if whole else None,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write page_id, url and html to archives in ``folder``; returns their paths and sizes.

    Payloads shorter than ``least_bytes`` are stored with every page. Only the
    returned archives count: a task that was run again may leave another file.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                ids, urls, refers = (batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
                for page, url, payload, other in zip(ids, urls, byte_texts(batch, "html"), refers):
                    size += out.write(packed := record(page, url, payload, other, date)) or len(packed)
                    count += 1
        if count:
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"]), pa.array([count]), pa.array([size])],
                ["path", "records", "bytes"],
            )

    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("payload"))
    # Copies are matched by digest without their text, and dealt over ``SALTS`` tasks, as one
    # error page can make up much of a crawl. Only then do the few references join the pages, by id.
    long = keyed.where(F.octet_length("html") >= least_bytes).select("page_id", "payload")
    copied = long.groupBy("payload").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("other"))
    holders = copied.where("holder != other").select(
        "payload", "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    salted = long.distinct().withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    references = salted.join(holders, ["payload", "salt"]).where("holder != page_id").select(
        "page_id", "payload", F.col("holder").alias("refers_to")
    )
    marked = keyed.join(references, ["page_id", "payload"], "left").select("page_id", "url", "html", "refers_to")
    return saved(marked.mapInArrow(write, "path string, records long, bytes long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives named by ``path``; ``payloads`` tells whether to return them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, held = [], 0
                    for member in members(stream):
                        rows.append(parse(member))
                        held += len(member)
                        if not payloads:
                            rows[-1]["payload"] = None
                        if held > 8 << 20:
                            yield _record_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _record_batch(rows)

    # A set number of tasks, since paths alone look too small to be worth more than one.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def _record_batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[name] for r in rows], kind) for name, kind in zip(rows[0], kinds)], list(rows[0])
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to archives, read them back and tell how each page is stored."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    archives = write_archives(pages, new_folder(spark, "archives"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
