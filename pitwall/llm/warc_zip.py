"""Web archives: WARC records packaged in ZIP files, written and read by Spark tasks.

An archive is a ZIP file whose members are stored as they are: WARC data under
``archive/``, in which each record is compressed by itself, and an index under
``indexes/`` with one line per record. The reader never extracts: it parses the ZIP directory (with its ZIP64
form for large archives), finds where the members lie, and reads single records
by their byte range, so one archive of any size is shared by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import partitions_for, store
from pitwall.session import fresh_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/data.cdxj"
# Signatures and fixed layouts of the ZIP format.
END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
LONGEST_COMMENT = 65_535
MOST = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A stored member and where its bytes lie in the archive."""

    name: str
    start: int
    size: int


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _open(path: str) -> pa.NativeFile:
    files, inner = _place(path)
    return files.open_input_file(inner)


def _read(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _directory(file: pa.NativeFile) -> tuple[int, int]:
    """Start and size of the central directory, from the end record or its ZIP64 form."""
    total = file.size()
    tail_start = max(0, total - LONGEST_COMMENT - 22 - 20)
    tail = _read(file, tail_start, total - tail_start)
    at = tail.rfind(END)
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
        at = tail.rfind(END, 0, at)  # the signature can also stand in the comment
    if at < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    size, start = struct.unpack_from("<II", tail, at + 12)
    entries = struct.unpack_from("<H", tail, at + 10)[0]
    if (MOST in (size, start) or entries == 0xFFFF) and at >= 20 and tail[at - 20:at - 16] == END64_LOCATOR:
        record = _read(file, struct.unpack_from("<Q", tail, at - 12)[0], 56)
        if record[:4] != END64:
            raise ValueError("damaged ZIP archive: no ZIP64 end record")
        size, start = struct.unpack_from("<QQ", record, 40)
    return start, size


def stored_members(file: pa.NativeFile) -> list[Member]:
    """Members that are stored uncompressed; only headers are read."""
    start, size = _directory(file)
    directory, at, members = _read(file, start, size), 0, []
    while directory[at:at + 4] == ENTRY:
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that do not fit above, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(wide) if full == MOST else full
                packed = next(wide) if packed == MOST else packed
                header = next(wide) if header == MOST else header
            extra = extra[4 + length:]
        if method == 0:
            local = _read(file, header, 30)
            if local[:4] != LOCAL:
                raise ValueError(f"damaged ZIP archive: no header of {name}")
            members.append(Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), full))
        at += 46 + name_size + extra_size + comment_size
    return members


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in fields if v is not None), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_originals(pages: DataFrame, id_column: str, payload_column: str, least_bytes: int = 0) -> DataFrame:
    """Add ``_digest``, ``_size`` and ``_original``, the largest id whose payload is the same.

    ``_original`` is NULL for payloads under ``least_bytes``. Only digests that
    occur more than once are joined back.
    """
    payload = F.coalesce(F.encode(payload_column, "UTF-8"), F.lit(b""))
    marked = pages.withColumns({"_digest": F.sha1(payload), "_size": F.length(payload).cast("long")})
    repeated = marked.where(F.col("_size") >= least_bytes).groupBy("_digest").agg(
        F.max(id_column).alias("_original"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return marked.join(repeated, "_digest", "left")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per page and return the archives' ``path`` and ``records``.

    Equal payloads of at least ``least_bytes`` are written once, as response of
    the page with the largest id; the others become revisit records that refer to
    it. Rows that repeat that page all stay responses. A NULL payload is empty,
    NULL ids and addresses are left out of the headers. A repeated or speculative
    task writes a file of another name, and only finished ones are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, 64) for batch in batches for at in range(0, batch.num_rows, 64))
        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        first = next(rows, None)
        if first is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        files, inner = _place(path)
        files.create_dir(inner.rpartition("/")[0], recursive=True)
        index, at = [], 0
        with files.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for page, url, text, original in chain([first], rows):
                    at = _append(data, index, at, page, url, text, original)
            with archive.open(INDEX, "w", force_zip64=True) as lines:
                for start, size in index:
                    lines.write(json.dumps({"offset": start, "length": size}).encode() + b"\n")
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "records"])

    marked = with_originals(pages, id_column, payload_column, least_bytes)
    return store(marked.select(id_column, url_column, payload_column, "_original").mapInArrow(run, "path string, records bigint"), "archives")


def _append(data: zipfile.ZipExtFile, index: list[tuple[int, int]], at: int, page, url, text, original) -> int:
    payload = (text or "").encode()
    revisit = original is not None and original != page
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    record = gzip.compress(_record([
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", url and url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", "sha1:" + digest_of(payload)), ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Page-ID", page), ("Refers-To-Page-ID", original if revisit else None),
    ], head if revisit else head + payload), 3, mtime=0)
    data.write(record)
    index.append((at, len(record)))
    return at + len(record)


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields of a WARC record with an HTTP block, the full payload's size, and the payload that it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n")[1:] if line.lower().startswith(b"content-length:")]
    return fields, int(sizes[0]) if sizes else len(payload), payload


def read_archives(archives: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Every record of the archives in column ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (NULL
    for revisits), and ``payload_bytes`` and ``payload_digest`` of the full
    payload. A response whose payload does not match its digest raises an error.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with _open(path) as file:
                members = {m.name: m for m in stored_members(file)}
                data, index = members[DATA], members[INDEX]
                lines = [json.loads(x) for x in _read(file, index.start, index.size).splitlines()]
            for at in range(0, len(lines), 10_000):
                part = lines[at:at + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(part)), pa.array([data.start + x["offset"] for x in part], pa.int64()),
                     pa.array([x["length"] for x in part], pa.int64())], ["path", "start", "size"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, opened = None, None
        for batch in (b.slice(at, 64) for b in batches for at in range(0, b.num_rows, 64)):
            rows = []
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if path != opened:
                    file, opened = _open(path), path
                fields, full, payload = parse_record(gzip.decompress(_read(file, start, size)))
                digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                if not revisit and (len(payload) != full or digest_of(payload) != digest):
                    raise ValueError(f"damaged record at {start} of {path}")
                rows.append((fields.get("Page-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], fields.get("Refers-To-Page-ID"),
                             None if revisit else payload, full, digest))
            types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
            names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    places = archives.select("path").repartition(partitions_for(archives.sparkSession)).mapInArrow(locate, "path string, start bigint, size bigint")
    dealt = places.repartitionByRange(partitions_for(archives.sparkSession), "path", "start").sortWithinPartitions("path", "start")
    records = dealt.mapInArrow(fetch, "page_id string, url string, record_type string, refers_to string, payload binary, "
                                      "payload_bytes bigint, payload_digest string")
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives that all executors share."""
    return fresh_folder(spark, "web-archives")
