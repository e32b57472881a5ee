"""WARC archives of web pages: written with one gzip member per record, read back record by record.

Pages with equal payloads are stored once, as the response of the largest page_id; the others become revisit records that
name it and keep only the HTTP headers. Archives are written and read through Spark's own file access, so any folder that
Spark can reach will do.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.config import run_folder
from fieldledger.llm.components import stored

RECORD_URN = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
#: Revisits are broadcast up to this many, 32 MB; more are joined by a shuffle.
BROADCAST_REVISITS = 1_000_000

_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, error string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not compressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_URN}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() else "%" + c.encode().hex("%").upper() for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _members(date: str, level: int):
    """Members without their last byte, a 0 that the text writer adds as its line end.

    A member ends with its length in little-endian order, so the byte is 0 for records under 16 MB. A longer record is
    followed by an empty member, which readers pass over.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                packed = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.slice(first, 128).columns)):
                    data = _member(record(page_id, url, (html or "").encode(), refers_to, date), level)
                    packed.append((data if data[-1] == 0 else data + _member(b"", level))[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])
    return run


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> None:
    """Write pages (page_id, url, html) as WARC files into the new folder ``folder``, one record per row.

    A null html is an empty payload, and empty payloads are equal to one another too; a null url gives no target header.
    page_id must be a unique long; rows without one are left out. Other columns are ignored.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keys = pages.select("page_id", F.sha1(F.encode("html", "utf-8")).alias("payload"))
    kept = keys.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(spark, keys.join(kept, "payload").where("page_id != refers_to").select("page_id", "refers_to"), "revisits")
    known = F.broadcast(revisits) if revisits.count() <= BROADCAST_REVISITS else revisits
    (pages.join(known, "page_id", "left").select("page_id", "url", "html", "refers_to")
     .mapInArrow(_members(date, level), "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\x00").option("compression", "none").text(folder))


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def read_members(file: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """The unpacked content of each gzip member, read piece by piece, and whether the member is whole."""
    rest = file.read(READ_BYTES)
    while rest:
        unpacker, parts = zlib.decompressobj(31), []
        try:
            while True:
                parts.append(unpacker.decompress(rest))
                rest = unpacker.unused_data
                if unpacker.eof or not (more := b"" if rest else file.read(READ_BYTES)):
                    break
                rest = more
        except zlib.error:  # what follows a damaged member cannot be framed
            yield b"".join(parts), False
            return
        yield b"".join(parts), unpacker.eof
        rest = rest or file.read(READ_BYTES)


def _number(urn: str | None) -> int | None:
    text = (urn or "").strip("<>").removeprefix(RECORD_URN)
    return int(text) if text.lstrip("-").isdigit() else None


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Each record of an archive, in order; ``error`` says what is wrong with it, if anything."""
    for data, whole in read_members(file):
        if not data and whole:
            continue
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _headers(head)
        length = int(fields.get("content-length", "0")) if fields.get("content-length", "0").isdigit() else -1
        block = rest[:max(length, 0)]
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields.get("warc-type") == "revisit"
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        size = _headers(http).get("content-length", "") if revisit else str(len(payload))
        error = ("damaged gzip member" if not whole else "content length" if len(block) != length or rest[length:] != b"\r\n\r\n"
                 else "block digest" if fields.get("warc-block-digest") != f"sha1:{digest(block)}"
                 else "payload digest" if not revisit and stated != digest(payload) else None)
        yield {"page_id": _number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
               "refers_to": _number(fields.get("warc-refers-to")), "payload_bytes": int(size) if size.isdigit() else None,
               "payload_digest": stated or None, "payload": None if revisit else payload, "error": error}


def _read(with_payload: bool):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in read_records(io.BytesIO(content.as_buffer())):
                    rows.append(row if with_payload else row | {"payload": None})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """A row for each record of the archives in ``folder``, checked against its lengths and digests.

    (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload, error). Revisits have no payload but the
    length and digest of the one they refer to. Records that fail a check are kept, with the reason in ``error``; a gzip
    member that cannot be unpacked ends its file. One archive is held in memory at a time, packed, and one record unpacked.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read(with_payload), _RECORDS)


def archived(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write the pages into archives in the cluster's shared folder and read them back, without payloads."""
    folder = run_folder(spark, "archives")
    write_archives(spark, pages, folder)
    return read_archives(spark, folder, with_payload=False)
