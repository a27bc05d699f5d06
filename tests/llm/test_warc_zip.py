"""Archives give back what was written; the ZIP reader agrees with the standard library."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from pitwall.llm import warc_zip as w


@pytest.mark.parametrize("comment", [b"", b"with PK\x05\x06 inside" + b"x" * 300])
def test_finds_stored_members(comment):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("plain é.txt", b"one")
        archive.writestr("packed", b"z" * 1000, zipfile.ZIP_DEFLATED)
        with archive.open("large", "w", force_zip64=True) as f:
            f.write(b"two" * 1000)
        archive.comment = comment
    file = pa.BufferReader(out.getvalue())
    found = {m.name: w._read(file, m.start, m.size) for m in w.stored_members(file)}
    assert found == {"plain é.txt": b"one", "large": b"two" * 1000}


def test_reads_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(5):
            archive.writestr(f"m{i}", b"%d" % i * 100)
    assert w.END64 in out.getvalue()
    file = pa.BufferReader(out.getvalue())
    assert [w._read(file, m.start, m.size) for m in w.stored_members(file)] == [b"%d" % i * 100 for i in range(5)]
    with pytest.raises(ValueError):
        w.stored_members(pa.BufferReader(b"no archive"))


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, least):
    rows = [(1, "http://a/1", "same page"), (2, "http://a/2", "same page"), (9, "u\r\nX: y", "same page"), (3, None, None), (4, "u", ""),
            (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 50), (None, "u", "alone"), (9, "u\r\nX: y", "same page"), (6, "u", "abc"), (7, "u", "abc")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, path string").repartition(3)
    archives = w.write_archives(pages, w.archive_folder(spark), least_bytes=least)
    got = w.read_archives(archives).collect()
    largest = {}
    for i, _, text in rows:
        if i is not None:
            largest[text or ""] = max(i, largest.get(text or "", i))
    expected = []
    for i, url, text in rows:
        data = (text or "").encode()
        target = largest.get(text or "") if len(data) >= least else None
        revisit = target is not None and target != i and [r[2] or "" for r in rows].count(text or "") > 1
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                         target if revisit else None, None if revisit else data))
    assert sorted(map(str, expected)) == sorted(
        str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None)) for r in got)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert w.read_archives(w.write_archives(pages, w.archive_folder(spark))).count() == 0
