"""Write web pages as WARC archives, and read archives record by record.

Every record is a gzip member of its own.  Tasks write their pages to archives of
bounded size, and the list of archives names only those of tasks that ended, so a
repeated task leaves no page twice.  Pages with equal payloads are stored once: the one
with the largest key as a ``response``, the others as ``revisit`` records that refer to it.

The reader goes through an archive once.  It inflates a member block by block, takes the
record's block by its content length, and compares SHA-1 digests of block and payload
with those in the header; of a revisit, only the block is there to compare.

Defined cases: a null payload is empty.  A null key or address is left out of the record
and read as null.  Rows that share both key and payload are all responses.  An archive
that ends inside a record, or a record whose length is wrong, is an error that names it.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskcast.llm.frequent_keys import join_by_frequency
from caskcast.llm.text_arrays import prepare_session

RECORD_ID = "urn:record:"
_GZIP = 31  # window bits that stand for a gzip wrapper
_BLOCK = 1 << 20
_BATCH_BYTES = 1 << 23
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("verified", pa.bool_())])


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def make_record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member; fields without a value are left out."""
    named = {"WARC-Type": kind, **fields, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    member = zlib.compressobj(wbits=_GZIP)
    return member.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + member.flush()


def page_record(key: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A page as a response, or as a revisit of ``original``."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Record-ID": f"<{RECORD_ID}{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return make_record("response", fields, head + payload)
    fields |= {"WARC-Refers-To": f"<{RECORD_ID}{original}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return make_record("revisit", fields, head)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write each page to an archive in ``folder``; returns each archive's ``path`` and number of ``records``.

    Payloads of fewer than ``least_revisit`` bytes are always stored whole.
    """
    prepare_session(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    copies = (pages.select(F.col(key).cast("long").alias("key"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
              .where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    copies.write.parquet(f"{folder}/copies")
    copies = pages.sparkSession.read.parquet(f"{folder}/copies")
    total = copies.agg(F.sum("copies")).first()[0] or 0
    marked = join_by_frequency(rows, copies, ["digest"], "copies", total, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        written, out, path, records = 0, None, "", 0
        for batch in batches:
            for row_key, address, data, original in zip(*(batch.column(c) for c in ("key", "url", "payload", "original")), strict=True):
                if out is None:
                    path, written, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                own, first = row_key.as_py(), original.as_py()
                record = page_record(own, address.as_py(), data.as_py(), None if first == own else first, date)
                out.write(record)
                written, records = written + len(record), records + 1
                if written >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.record_batch({"path": [f"{folder}/{path}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{path}"], "records": [records]})

    marked.select("key", "url", "payload", "original").mapInArrow(write, "path string, records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def members(source: BinaryIO) -> Iterator[bytes]:
    """The contents of each gzip member, one at a time."""
    data = source.read(_BLOCK)
    while data:
        inflate, parts = zlib.decompressobj(_GZIP), []
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data or source.read(_BLOCK)
        yield b"".join(parts)


def parse_record(member: bytes) -> dict:
    """A record's fields as in ``RECORDS``."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields.get("content-length", -1))
    block = rest[:size]
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
    kind, payload, length = fields.get("warc-type"), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        length = int(stated[1]) if kind == "revisit" and stated else len(payload)
    expected = {fields.get("warc-block-digest"): block} | ({} if kind == "revisit" else {fields.get("warc-payload-digest"): payload})
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind, "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": length, "payload": None if kind == "revisit" else payload,
        "verified": all(stated is None or stated == digest(data) for stated, data in expected.items()),
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in column ``path``; without ``payloads``, that column is null."""
    prepare_session(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(place, compression=None) as source:
                    try:
                        for member in members(source):
                            rows.append(parse_record(member) | ({} if payloads else {"payload": None}))
                            size += len(member) if payloads else 1000
                            if size >= _BATCH_BYTES:
                                yield pa.RecordBatch.from_pylist(rows, RECORDS)
                                rows, size = [], 0
                    except (ValueError, zlib.error) as fault:
                        raise ValueError(f"{path}: {fault}") from fault
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    schema = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary, verified boolean")
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
