"""WARC archives of web pages: parallel writer and sequential, verifying reader.

An archive is a chain of gzip members, one for each record, so a reader can start at any
record and a damaged one doesn't spoil the rest.  Pages with equal payloads are stored
once; the others are ``revisit`` records that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.llm.common import slices
from payoutwatch.session import fresh_path, staged

CHUNK = 1 << 16
# An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
RECORD_ID = "urn:page:"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or local path."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One gzip member with a response, or a revisit that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    named = "" if page_id is None else page_id
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{named}>",
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Callable[[int], bytes]]:
    """For each gzip member a function that returns up to n more of its bytes."""
    waiting = stream.read(CHUNK)
    while waiting:
        unpacker = zlib.decompressobj(31)

        def more(n: int) -> bytes:
            nonlocal waiting
            while not unpacker.eof:
                data = unpacker.decompress(waiting, n)
                waiting = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
                if data:
                    return data
                if not unpacker.eof and not waiting:
                    waiting = stream.read(CHUNK)
                    if not waiting:
                        raise ValueError("the archive ends inside a record")
            return b""

        yield more
        while more(CHUNK):
            pass
        waiting = waiting or stream.read(CHUNK)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, in order.

    Bytes are unpacked as they are needed and framed by Content-Length.  Raises ValueError
    if a record is cut short, runs on, or doesn't match its block or payload digest.
    """
    for more in _members(stream):
        data = b""
        while b"\r\n\r\n" not in data:
            got = more(CHUNK)
            if not got:
                raise ValueError("a record has no end of headers")
            data += got
        head, _, data = data.partition(b"\r\n\r\n")
        headers = _headers(head)
        length = int(headers["content-length"])
        parts, size = [data], len(data)
        while size < length + 4:
            got = more(CHUNK)
            if not got:
                break
            parts.append(got)
            size += len(got)
        data = b"".join(parts)
        if data[length:] != b"\r\n\r\n" or more(1):
            raise ValueError(f"record {headers.get('warc-record-id')} doesn't have its stated length")
        block = data[:length]
        if headers.get("warc-block-digest", (own := f"sha1:{digest(block)}")) != own:
            raise ValueError(f"record {headers.get('warc-record-id')} doesn't match its block digest")
        if headers["warc-type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            if headers.get("warc-payload-digest", (own := f"sha1:{digest(payload)}")) != own:
                raise ValueError(f"record {headers.get('warc-record-id')} doesn't match its payload digest")
        yield headers, block


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write a record per page under ``folder``; returns the finished archives' ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the least
    ``page_id`` is stored and the others refer to it.  Null html is an empty payload.
    Every attempt of a task writes files of its own, and only those of the attempt that
    finished are listed, so lost executors and repeated tasks leave no double records.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("sha1"))
    first = (
        hashed.where(F.octet_length("html") >= min_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("sha1", "first_id")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = hashed.join(first, "sha1", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        for batch in batches:
            for part in slices(batch, "html"):
                for page_id, url, html, other in zip(*(c.to_pylist() for c in part.columns)):
                    if out is None:
                        system, root = file_system(folder)
                        system.create_dir(root, recursive=True)
                        name = f"pages-{uuid.uuid4().hex}.warc.gz"
                        out, path = system.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}"
                    out.write(record(page_id, url, html.encode(), date, other))
                    if out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return staged(rows.mapInArrow(run, "path string"), "warc")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per response or revisit record of the archives in column ``path``.

    ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (of the full payload, also
    for revisits), ``record_type``, ``refers_to`` and ``html`` (null for revisits).
    """
    fields = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html")
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    schema = pa.schema(list(zip(fields, kinds)))

    def page(value: str | None) -> int | None:
        named = (value or "").strip("<>").removeprefix(RECORD_ID)
        return int(named) if named else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, local = file_system(path)
            rows, size = [], 0
            with system.open_input_stream(local, compression=None) as stream:
                for headers, block in read_records(stream):
                    if headers["warc-type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stored = headers["warc-type"] == "response"
                    rows.append((
                        page(headers["warc-record-id"]), headers["warc-target-uri"],
                        int(_headers(http)["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:"),
                        headers["warc-type"], page(headers.get("warc-refers-to")), payload.decode() if stored else None,
                    ))
                    size += len(block)
                    if len(rows) >= 5000 or size >= 8 << 20:
                        yield pa.RecordBatch.from_pydict(dict(zip(fields, zip(*rows))), schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(fields, zip(*rows))), schema=schema)

    # A number given keeps small lists of large archives from being read by one task.
    return archives.repartition(max(1, archives.count())).mapInArrow(run, "page_id long, url string, payload_bytes long, "
                                                   "payload_digest string, record_type string, refers_to long, html string")


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in the shared work folder and read them back."""
    return read_archives(write_archives(pages, fresh_path(spark, "warc")))
