"""Web archives (WARC): writing pages as records and reading archives by byte range.

The writer lets Spark's text sink place the bytes, so any store Spark can write to
works and a retried task leaves no half-written file.  Each record is one gzip member.
A member ends with its length as four little-endian bytes, whose last one is zero for
records under 16 MiB; that zero is the sink's line separator.  A longer record is
followed by an empty member, which ends in a zero too.

The reader cuts archives into byte ranges.  A task looks for the gzip magic in its
range, takes a candidate only if it decodes to a WARC header, and reads every record
that starts inside the range, past the range's end where necessary.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.session import new_work_dir, read_table

GZIP_MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
_READ_BYTES = 1 << 20
_RECORD_ID = "urn:page:"
_INDEX = "page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, response_id: int | None) -> bytes:
    """One record; a revisit (``response_id`` given) keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if response_id is not None else http + payload
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response_id is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if response_id is not None:
        lines[4:4] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{_RECORD_ID}{response_id}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the largest
    ``page_id`` is a response and the others are revisits of it.  A null html is an empty
    payload and a null url an empty address; rows that repeat a page are all written alike.
    A page without an id can't be referred to, so it is always a response.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    shared = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                out = []
                for row in batch.slice(start, 256).to_pylist():
                    refers = row["response_id"] if row["page_id"] is not None and row["response_id"] != row["page_id"] else None
                    data = _member(_record(row["page_id"], row["url"], row["payload"], row["digest"], refers))
                    out.append((data if data[-1] == 0 else data + _member(b""))[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (
        rows.join(shared, "digest", "left")
        .withColumn("response_id", F.when(F.length("payload") >= min_revisit_bytes, F.col("response_id")))
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .text(path)
    )


def _headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    pairs = (line.split(":", 1) for line in block.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


class _Source:
    """A file read forward in blocks from any offset."""

    def __init__(self, file: pa.NativeFile, size: int):
        self.file, self.size = file, size

    def blocks(self, at: int, end: int | None = None) -> Iterator[bytes]:
        end = self.size if end is None else min(end, self.size)
        while at < end:
            self.file.seek(at)
            block = self.file.read(min(_READ_BYTES, end - at))
            if not block:
                return
            yield block
            at += len(block)


def _decode(source: _Source, at: int) -> tuple[bytes, int] | None:
    """The text of the gzip member at ``at`` and the offset behind it; None if it isn't a WARC record."""
    unpacker, parts, seen, used = zlib.decompressobj(31), [], b"", 0
    try:
        for block in source.blocks(at):
            part = unpacker.decompress(block)
            parts.append(part)
            used += len(block) - len(unpacker.unused_data)
            if len(seen) < 5:
                seen += part[:5]
                if not b"WARC/".startswith(seen[:5]):
                    return None
            if unpacker.eof:
                return (b"".join(parts), at + used) if seen[:5] == b"WARC/" else None
    except zlib.error:
        return None
    return None


def _starts(source: _Source, start: int, end: int) -> Iterator[int]:
    """Offsets in [start, end) at which the gzip magic stands."""
    tail, at = b"", start
    for block in source.blocks(start, end + len(GZIP_MAGIC) - 1):
        window, base = tail + block, at - len(tail)
        found = window.find(GZIP_MAGIC)
        while found >= 0:
            yield base + found
            found = window.find(GZIP_MAGIC, found + 1)
        at += len(block)
        tail = window[-(len(GZIP_MAGIC) - 1) :]


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    body = rest[: int(fields.get("content-length", len(rest)))]
    http, _, payload = body.partition(b"\r\n\r\n")
    number = lambda name: (lambda x: int(x) if x.lstrip("-").isdigit() else None)(fields.get(name, "").strip("<>").removeprefix(_RECORD_ID))
    revisit = fields.get("warc-type") == "revisit"
    return {
        "page_id": number("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": number("warc-refers-to") if revisit else None,
        "url": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": int(_headers(http).get("content-length", 0)) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the gzip-compressed archives under ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for revisits too,
    whose ``payload`` is null.  Archives of any size are cut into ranges of ``range_bytes``.
    """
    ranges = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0L), {range_bytes}L)")))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _INDEX.split(", "))]
        )
        for batch in batches:
            for part in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(part["path"])
                with store.open_input_file(name) as file:
                    source, rows, behind, held = _Source(file, part["length"]), [], 0, 0
                    for at in _starts(source, part["start"], part["start"] + range_bytes):
                        if at < behind or (found := _decode(source, at)) is None:
                            continue
                        behind = found[1]
                        rows.append(_parse(found[0]))
                        held += len(found[0])
                        if held > 8 * _READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # An explicit number of tasks: the rows are few and short, but each is a long read.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, _INDEX)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the page table and return the index of the records read back from the archives."""
    path = new_work_dir(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)
    return read_warc(spark, path).drop("payload", "url")
