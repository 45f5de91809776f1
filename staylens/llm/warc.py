"""Write crawled pages as compressed WARC archives and read archives back in parallel.

A ``.warc.gz`` file is a row of gzip members, one for each record, so it can be split although it is
compressed.  A reading task gets a byte range, looks for the gzip magic in it, and takes the first place whose
member decodes to a WARC header as the start of a record.  From there it reads record after record.  It owns
those that start inside its range, and reads past the end to finish the last one.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import shared_folder, stored
from staylens.session import ship_package

SPLIT_BYTES = 32 << 20
BLOCK = 1 << 18
STEP = 1 << 13
MAGIC = b"\x1f\x8b\x08"

_FILES = "path string, size long, records long"
_RECORD = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("type", pa.string()),
                     ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
                     ("payload_digest", pa.string())])
_RECORD_DDL = ("path string, offset long, type string, headers map<string,string>, payload binary, "
               "payload_digest string")


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit of the page ``original``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
        "Payload-Length": len(payload),
    }
    if original is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "Refers-To-Page-ID": original}
    block = http if original is not None else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush())


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write one record for each row of ``pages``; returns the files as (path, size, records).

    Of pages with equal payloads, the one with the largest id is stored whole, and the others are revisits that
    refer to it.  Rows that repeat that id are stored whole too.  Rows without an id revisit the largest id, or
    are stored whole if no such row has one.  A null payload is empty.  Files lie in the shared checkpoint
    folder.  A task that runs again writes a new file, and only the files of the attempts that count are listed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = shared_folder(spark, "archives")
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(copies.drop("n"), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        out = None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                member = record_bytes(*(v.as_py() for v in row), date)
                out.write(member)
                size, records = size + len(member), records + 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "size": size, "records": records}])

    return stored(marked.mapInArrow(write, _FILES), "archive-files")


def _first_record(source: pa.NativeFile, start: int, end: int) -> int | None:
    """Place of the first gzip member in [start, end) that holds a WARC record."""
    at = start
    while at < end:
        block = source.read_at(min(BLOCK, end - at) + len(MAGIC) - 1, at)
        found = block.find(MAGIC)
        while found >= 0:
            try:
                head = zlib.decompressobj(31).decompress(source.read_at(4096, at + found), 16)
            except zlib.error:
                head = b""
            if head.startswith(b"WARC/1."):
                return at + found
            found = block.find(MAGIC, found + 1)
        at += BLOCK
    return None


class _Window:
    """Reads an archive forward a block at a time, so that small members share one read."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.start, self.held = source, 0, memoryview(b"")

    def read(self, at: int, size: int) -> memoryview:
        """``size`` bytes from a place on, fewer at the end of the file."""
        if not self.start <= at <= self.start + len(self.held) - size:
            self.start, self.held = at, memoryview(self.source.read_at(BLOCK, at))
        return self.held[at - self.start : at - self.start + size]

    def member(self, at: int) -> tuple[bytes, int]:
        """Content of the gzip member at a place, and where it ends."""
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            block = self.read(at, STEP)
            if not block:
                raise zlib.error("the file ends inside a member")
            parts.append(unpack.decompress(block))
            at += len(block) - len(unpack.unused_data)
        return b"".join(parts), at


def _parse(record: bytes) -> dict:
    """Type, headers, payload and its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers[name.strip()] = value.strip()
    names = {k.lower(): v for k, v in headers.items()}
    length = names.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest
    if names.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    kind = names.get("warc-type")
    said = names.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {"type": kind, "headers": list(headers.items()), "payload": None if kind == "revisit" else block,
            "payload_digest": said if kind == "revisit" else digest(block)}


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """Records that start inside a byte range of an archive.  Damaged members are skipped."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        at, window = _first_record(source, start, end), _Window(source)
        while at is not None and at < end:
            try:
                record, after = window.member(at)
            except zlib.error:
                at = _first_record(source, at + 1, end)
                continue
            if record.startswith(b"WARC/1."):
                yield {"path": path, "offset": at} | _parse(record)
            at = after if window.read(after, len(MAGIC)) == MAGIC else _first_record(source, after, end)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read all records of ``files`` (path, size), each in ranges of ``split_bytes``.

    Returns (path, offset, type, headers, payload, payload_digest).  The digest of a stored payload is computed
    from what was read; revisits have no payload and repeat the digest of their header.  A payload that is
    itself an archive, stored without compression and cut by a range's start, would be taken for records.
    """
    ship_package(files.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)),
                                  F.lit(split_bytes).cast("long")))
    splits = files.select("path", starts.alias("start")).withColumn("end", F.col("start") + split_bytes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                for record in read_range(split["path"], split["start"], split["end"]):
                    held.append(record)
                    size += len(record["payload"] or b"") + 1000
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema=_RECORD)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=_RECORD)

    tasks = min(max(splits.count(), 1), 10_000)  # each takes one range or more
    return splits.repartition(tasks, "path", "start").mapInArrow(read, _RECORD_DDL)
